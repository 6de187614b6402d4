"""How many different clients buy in a period, from daily summaries that can be combined.

Distinct clients of several days cannot be added up, so each day keeps a HyperLogLog sketch of
its clients beside its exact figures.  The sketches of any days combine into that of all of them, and no
order is read again.  With 2^14 registers an estimate has a standard error of 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.functions.periods import ALL_HISTORY, DayRange

REGISTERS_LOG2 = 14


def daily_summaries(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """``date, orders, revenue, clients`` per day with orders; ``clients`` is a sketch of their names.

    Orders are counted per client id and day first, so that many orders of one client cost little.
    """
    per_client = orders.groupBy("date", "client_id").agg(F.count("*").alias("orders"), F.sum("total_sum").alias("revenue"))
    return (per_client.join(clients.select("client_id", "client_name"), "client_id").groupBy("date")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
                 F.hll_sketch_agg("client_name", REGISTERS_LOG2).alias("clients")))


def _combined() -> list[F.Column]:
    return [F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("active_clients"), F.sum("orders").alias("orders"),
            F.sum("revenue").cast("decimal(24,2)").alias("revenue")]


def activity_in(summaries: DataFrame, period: DayRange = ALL_HISTORY) -> DataFrame:
    """``active_clients, orders, revenue`` of a whole period, as one row."""
    return summaries.where(period.test("date")).agg(*_combined())


def trailing_active_clients(summaries: DataFrame, period_days: int = 30) -> DataFrame:
    """``date, active_clients, orders, revenue`` of the ``period_days`` days up to each day with orders."""
    if int(period_days) < 1:
        raise ValueError("a trailing period has one day at least")
    later = F.explode(F.sequence(F.lit(0), F.lit(int(period_days) - 1)))
    spread = summaries.select("*", later.alias("_later")).withColumn("date", F.date_add("date", F.col("_later")))
    return spread.groupBy("date").agg(*_combined()).join(summaries.select("date"), "date", "left_semi")
