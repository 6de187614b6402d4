"""Reports on the hand-worked store in golden.py."""

import datetime as dt
from decimal import Decimal as D

import golden
import pytest
from pyspark.sql import functions as F

from salesfold.functions.periods import ALL_HISTORY, inclusive_range, report_period, since
from salesfold.operators import lifecycle, order_value, pareto, summaries, views
from salesfold.sources.store import Store

QUARTER = inclusive_range("2024-01-01", "2024-03-31")


@pytest.fixture(scope="module")
def store(spark):
    return golden.store(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_abc_clients_quarter(store):
    assert rows(pareto.abc_clients(store, QUARTER)) == [
        ("Alder", D("800.00"), 2, D("80.00"), D("80.00"), "A", D("400.00")),
        ("Birch", D("150.00"), 2, D("15.00"), D("95.00"), "B", D("75.00")),
        ("Cedar", D("30.00"), 1, D("3.00"), D("98.00"), "C", D("30.00")),
        ("Dune", D("20.00"), 1, D("2.00"), D("100.00"), "C", D("20.00")),
    ]


def test_abc_clients_trailing_30_days(store):
    period = report_period(golden.AS_OF, 30)
    assert rows(pareto.abc_clients(store, period)) == [
        ("Alder", D("500.00"), 1, D("96.15"), D("96.15"), "C", D("500.00")),
        ("Dune", D("20.00"), 1, D("3.85"), D("100.00"), "C", D("20.00")),
    ]


def test_abc_goods_quarter(store):
    assert rows(pareto.abc_goods(store, QUARTER)) == [
        ("Mint", D("800.00"), 2, D("81.63"), D("81.63"), "B"),
        ("Lime", D("150.00"), 2, D("15.31"), D("96.94"), "C"),
        ("s4", D("30.00"), 1, D("3.06"), D("100.00"), "C"),
    ]


def test_average_check_overall_and_empty(store):
    assert rows(order_value.average_check_overall(store)) == [("overall", D("166.67"), 6, D("1000.00"))]
    feb = inclusive_range("2024-02-01", "2024-02-29")
    assert rows(order_value.average_check_overall(store, feb)) == [("overall", None, 0, D("0.00"))]


def test_average_check_month(store):
    assert rows(order_value.average_check_month(store)) == [
        (dt.date(2024, 1, 1), D("150.00"), 3, D("450.00")),
        (dt.date(2024, 3, 1), D("183.33"), 3, D("550.00")),
    ]


def test_average_check_fallback_note(store):
    out = order_value.average_check(store, "price_type")
    assert rows(out) == [("overall", D("166.67"), 6, D("1000.00"), "Unknown dim='price_type', used overall")]
    assert rows(order_value.average_check(store, None))[0][-1] == "Unknown dim='None', used overall"


def test_new_customers_trailing_and_range(store):
    out = lifecycle.new_customers(store, golden.AS_OF, 30)
    assert rows(out) == [("Dune", dt.date(2024, 3, 2), dt.date(2024, 3, 2), D("20.00"),
                          dt.date(2024, 3, 1), dt.date(2024, 3, 30))]
    jan = lifecycle.new_customers(store, None, None, "2024-01-01", "2024-01-31")
    assert rows(jan) == [
        ("Alder", dt.date(2024, 1, 1), dt.date(2024, 1, 1), D("300.00"), dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
        ("Birch", dt.date(2024, 1, 31), dt.date(2024, 1, 31), D("100.00"), dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    ]


def test_inactive_clients_cutoff_60(store):
    assert rows(lifecycle.inactive_clients(store, golden.AS_OF, 60)) == [
        ("Birch", dt.date(2024, 1, 31), D("50.00"), 2, D("150.00"), 60)]


def test_totals_by_client_id_and_sku(store):
    assert rows(summaries.total_sales_by_client(store)) == [
        ("Alder", D("500.00")), ("Alder", D("300.00")), ("Birch", D("150.00")),
        ("Cedar", D("30.00")), ("Dune", D("20.00"))]
    assert rows(summaries.top_selling_products(store)) == [
        ("Lime", D("6.000")), ("Mint", D("5.000")), ("Mint", D("3.000")), ("Sage", D("1.500"))]


def test_year_start_drops_first_of_january(store):
    ids = {r.order_id for r in views.order_view(store, since("year_start", golden.AS_OF)).collect()}
    assert ids == {"o2", "o3", "o4", "o5", "o6"}
    ids = {r.order_id for r in views.order_view(store, since("2024-01-01")).collect()}
    assert "o1" in ids


def _equal_store(spark, amounts):
    from salesfold import schemas
    clients = spark.createDataFrame([(f"k{i}", f"N{i}", None, None, None, golden.AUDIT, golden.AUDIT)
                                     for i in range(len(amounts))], schemas.CLIENTS)
    orders = spark.createDataFrame([(f"x{i}", f"k{i}", dt.date(2024, 1, 5), D(a), "retail", "confirmed",
                                     golden.AUDIT, golden.AUDIT) for i, a in enumerate(amounts)], schemas.ORDERS)
    empty = golden.store(spark)
    return Store(clients, empty.products, orders, empty.lines.limit(0))


def test_cumulative_rounded_versus_exact(spark):
    st = _equal_store(spark, ["10.00", "10.00", "10.00"])
    rounded = [r.cumulative_share for r in pareto.abc_clients(st, ALL_HISTORY).collect()]
    exact = [r.cumulative_share for r in pareto.abc_clients(st, ALL_HISTORY, "exact").collect()]
    assert rounded == [D("33.33"), D("66.66"), D("99.99")]
    assert exact == [D("33.33"), D("66.67"), D("100.00")]


def test_average_rounds_half_to_even(spark):
    st = _equal_store(spark, ["0.12", "0.13"])
    st = Store(st.clients.withColumn("client_name", F.lit("Same")), st.products, st.orders, st.lines)
    assert rows(order_value.average_check_client(st))[0][1] == D("0.12")
    st2 = _equal_store(spark, ["1.01", "1.02"])
    st2 = Store(st2.clients.withColumn("client_name", F.lit("Same")), st2.products, st2.orders, st2.lines)
    assert rows(order_value.average_check_client(st2))[0][1] == D("1.02")


def test_half_a_range_is_an_error():
    with pytest.raises(ValueError):
        report_period(golden.AS_OF, None, "2024-01-01", None)


def test_sample_is_distinct_despite_repeated_rows(spark):
    st = golden.store(spark)
    # 128 extra copies of one made-up order
    many = st.orders.where("order_id = 'o1'").withColumn("_c", F.explode(F.sequence(F.lit(1), F.lit(128)))).drop("_c")
    dup = Store(st.clients, st.products, st.orders.unionByName(many), st.lines)
    ids = summaries.sampled_order_ids(dup, ALL_HISTORY, n=4, seed=3)
    assert len(ids) == len(set(ids)) == 4
    assert summaries.sampled_order_ids(dup, ALL_HISTORY, n=50) and len(
        summaries.sampled_order_ids(dup, ALL_HISTORY, n=50)) == 6


def test_reports_follow_the_stored_files(spark, sf0001, tmp_path):
    """Order files replaced between two calls change the next ABC report."""
    import shutil

    from salesfold import jobs
    root = tmp_path / "store"
    shutil.copytree(sf0001, root, copy_function=shutil.copy)
    before = {r.client: r.total_revenue for r in jobs.abc_clients(spark, str(root)).collect()}
    orders = spark.read.parquet(f"{sf0001}/order_headers.parquet")
    doubled = orders.withColumn("total_sum", (F.col("total_sum") * 2).cast("decimal(14,2)")).toPandas()
    path = root / "order_headers.parquet"
    path.chmod(0o644)
    spark.createDataFrame(doubled, orders.schema).toPandas().to_parquet(path, coerce_timestamps="us")
    after = {r.client: r.total_revenue for r in jobs.abc_clients(spark, str(root)).collect()}
    assert before and after == {k: 2 * v for k, v in before.items()}


def test_samples_differ_without_a_seed(spark, sf001):
    from salesfold import jobs
    draws = {tuple(sorted(r.order_id for r in jobs.sample_orders(spark, sf001).collect())) for _ in range(3)}
    assert len(draws) > 1


def test_purchase_frequency(store):
    assert sorted(rows(lifecycle.purchase_frequency(store, QUARTER))) == [
        ("Alder", 2, dt.date(2024, 1, 1), dt.date(2024, 3, 31), D("90.00")),
        ("Birch", 2, dt.date(2024, 1, 31), dt.date(2024, 1, 31), D("0.00")),
        ("Cedar", 1, dt.date(2024, 3, 1), dt.date(2024, 3, 1), None),
        ("Dune", 1, dt.date(2024, 3, 2), dt.date(2024, 3, 2), None),
    ]
    assert {r.client for r in lifecycle.purchase_frequency(store, QUARTER, min_orders=2).collect()} == {"Alder", "Birch"}


def test_client_retention(store):
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(rows(lifecycle.client_retention(store))) == [
        (january, 0, 2, 2, D("100.00"), D("450.00")),
        (january, 2, 2, 1, D("50.00"), D("500.00")),
        (march, 0, 2, 2, D("100.00"), D("50.00")),
    ]


def test_declined_goods(store):
    """The 31 days of March against the 31 before them: only the item sold on 31 January earned less."""
    march = inclusive_range("2024-03-01", "2024-03-31")
    assert rows(summaries.declined_goods(store, march)) == [("Lime", D("150.00"), D("0.00"), D("-150.00"))]
