"""Average order value ("average check") overall, per client, per month or both.

The mean is the exact decimal revenue divided by the number of orders, rounded
half-even to cents once.  Any other ``dim`` falls back to the overall figures
with a note naming the dimension asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.functions import sqltext
from salesfold.functions.periods import ALL_HISTORY, DayRange, month_start
from salesfold.functions.rounding import half_even_ratio
from salesfold.operators.views import orders_per_client_id
from salesfold.sources.store import Store

DIMENSIONS = ("overall", "client", "month", "client_month")
MONEY_SUM = "decimal(24,2)"


def _avg(revenue: str = "revenue", orders: str = "orders") -> F.Column:
    return half_even_ratio(F.col(revenue), F.col(orders)).cast(MONEY_SUM)


def average_check_overall(store: Store, period: DayRange = ALL_HISTORY) -> DataFrame:
    """One row ``dimension, avg_check, orders, revenue``; NULL mean and 0 revenue when empty."""
    measures = [F.count("order_id").alias("orders"), F.sum("total_sum").alias("revenue")]
    agg = orders_per_client_id(store, period, measures, []).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    return agg.select(F.lit("overall").alias("dimension"), _avg().alias("avg_check"),
                      "orders", "revenue")


def _grouped(store: Store, period: DayRange, keys: list) -> DataFrame:
    measures = [F.count("order_id").alias("orders"), F.sum("total_sum").alias("revenue")]
    month = [month_start("date").alias("month")] if "month" in keys else []
    return orders_per_client_id(store, period, measures, month).groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


def average_check_client(store: Store, period: DayRange = ALL_HISTORY) -> DataFrame:
    """``client, avg_check, orders, revenue``, by the unrounded mean descending."""
    g = _grouped(store, period, ["client"])
    return g.select("client", _avg().alias("avg_check"), "orders", "revenue").orderBy(
        (F.col("revenue") / F.col("orders")).desc(), F.col("client").asc())


def average_check_month(store: Store, period: DayRange = ALL_HISTORY) -> DataFrame:
    """``month, avg_check, orders, revenue`` for months with orders, in month order."""
    g = _grouped(store, period, ["month"])
    return g.select("month", _avg().alias("avg_check"), "orders", "revenue").orderBy("month")


def average_check_client_month(store: Store, period: DayRange = ALL_HISTORY) -> DataFrame:
    """``client, month, avg_check, orders, revenue`` by client then month."""
    g = _grouped(store, period, ["client", "month"])
    return g.select("client", "month", _avg().alias("avg_check"), "orders", "revenue").orderBy(
        "client", "month")


def average_check_fallback(store: Store, dim, period: DayRange = ALL_HISTORY) -> DataFrame:
    """Overall figures plus ``note`` = ``Unknown dim='<dim>', used overall``."""
    note = f"Unknown dim='{dim}', used overall"
    return average_check_overall(store, period).withColumn("note", F.lit(note))


def average_check(store: Store, dim=None, period: DayRange = ALL_HISTORY) -> DataFrame:
    """Dispatch on ``dim``; exact match, so case and spaces matter."""
    if dim == "overall":
        return average_check_overall(store, period)
    if dim == "client":
        return average_check_client(store, period)
    if dim == "month":
        return average_check_month(store, period)
    if dim == "client_month":
        return average_check_client_month(store, period)
    return average_check_fallback(store, dim, period)


# Reference SQL (DuckDB) over all history.
AVERAGE_CHECK_OVERALL_SQL = f"""
SELECT 'overall' AS dimension, {sqltext.ratio_sql('revenue', 'orders')} AS avg_check, orders, revenue
FROM (SELECT count(DISTINCT order_id) AS orders,
             CAST(coalesce(sum(total_sum), 0) AS DECIMAL(24,2)) AS revenue
      FROM ({sqltext.ORDER_VIEW}))
"""
AVERAGE_CHECK_FALLBACK_SQL = f"""
SELECT *, 'Unknown dim=''None'', used overall' AS note FROM ({AVERAGE_CHECK_OVERALL_SQL})
"""


def _grouped_sql(keys: str, order: str) -> str:
    return f"""
SELECT {keys}, {sqltext.ratio_sql('revenue', 'orders')} AS avg_check, orders, revenue
FROM (SELECT {keys}, count(order_id) AS orders, CAST(sum(total_sum) AS DECIMAL(24,2)) AS revenue
      FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM ({sqltext.ORDER_VIEW}))
      GROUP BY {keys})
ORDER BY {order}
"""


AVERAGE_CHECK_CLIENT_SQL = _grouped_sql("client", "revenue / orders DESC, client")
AVERAGE_CHECK_MONTH_SQL = _grouped_sql("month", "month")
AVERAGE_CHECK_CLIENT_MONTH_SQL = _grouped_sql("client, month", "client, month")
