"""Rounding, periods and the scale-out running sum."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesfold.functions.periods import ceil_day, since, trailing_days
from salesfold.functions.rounding import half_even_ratio
from salesfold.functions.running import ranked_running_sums

cents = st.integers(min_value=-10**12, max_value=10**12)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(cents, cents.filter(lambda x: x != 0)), min_size=50, max_size=50))
def test_half_even_ratio_is_exact(spark, pairs):
    pairs += [(1, 8), (3, 8), (5, 8), (-5, 8), (1015, 1000), (125, 1000), (-125, 1000), (0, 7)]
    df = spark.createDataFrame([(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs], "a decimal(24,2), b decimal(24,2)")
    got = [r[0] for r in df.select(half_even_ratio(F.col("a"), F.col("b"))).collect()]
    want = [(Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) for a, b in pairs]
    assert got == want


def test_half_even_ratio_null_on_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00"))], "a decimal(24,2), b decimal(24,2)")
    assert df.select(half_even_ratio(F.col("a"), F.col("b"))).first()[0] is None


def test_ceil_day_and_windows():
    assert ceil_day(dt.datetime(2024, 3, 1)) == dt.date(2024, 3, 1)
    assert ceil_day(dt.datetime(2024, 3, 1, 0, 0, 1)) == dt.date(2024, 3, 2)
    w = trailing_days(dt.datetime(2024, 3, 31, 12), 30)
    assert (w.start, w.stop) == (dt.date(2024, 3, 2), dt.date(2024, 4, 1))
    assert since("year_start", dt.datetime(2024, 3, 31, 12)).start == dt.date(2024, 1, 2)
    assert since("year_start", dt.datetime(2024, 3, 31)).start == dt.date(2024, 1, 1)
    assert since(10, dt.datetime(2024, 3, 31)).start == dt.date(2024, 3, 21)


def test_bucketed_running_sums_equal_single_task(spark):
    rows = [(f"k{i:03d}", Decimal(i % 17) + Decimal("0.25")) for i in range(400)]
    rows += [(f"t{i}", Decimal("5.25")) for i in range(60)]  # many ties on one value
    df = spark.createDataFrame(rows, "key string, v decimal(14,2)")
    one = ranked_running_sums(df, "v", "key", {"run": "v"}, ranges=1)
    many = ranked_running_sums(df, "v", "key", {"run": "v"}, ranges=7)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total, want = Decimal(0), {}
    for k, v in ordered:
        total += v
        want[k] = total
    assert {r.key: r.run for r in many.collect()} == want


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from salesfold import jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append([tuple(r) for r in jobs.abc_clients_exact(spark, sf001, period_days=90).collect()])
            out.append(sorted(map(tuple, jobs.average_check_client_month(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert out[0] == out[2] and out[1] == out[3]
