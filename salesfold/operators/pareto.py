"""Pareto (ABC) classes of clients and of products.

Rows are ranked by revenue, highest first (name ascending on ties).  A row's
running share includes its own share; up to 80 % is class A, up to 95 % B, the
rest C.  Two ways to form the running share are offered:

* ``"rounded"`` adds up the per-row shares *after* rounding them to two places,
  as the sales team's spreadsheets always did.  It need not end at 100 and
  drifts further the more rows there are.
* ``"exact"`` divides the running revenue by the grand total and rounds once, so
  it always ends at 100.00 for a positive total.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.functions import sqltext
from salesfold.functions.classes import abc_category
from salesfold.functions.periods import ALL_HISTORY, DayRange
from salesfold.functions.rounding import half_even_ratio, percent_half_even
from salesfold.functions.running import ranked_running_sums
from salesfold.operators.views import line_view, orders_per_client_id
from salesfold.sources.store import Store, materialize

SHARE = "decimal(10,2)"
REVENUE = "decimal(24,2)"


def revenue_by_client(store: Store, period: DayRange = ALL_HISTORY) -> DataFrame:
    """``client, total_revenue, orders_count`` of the orders in ``period``.

    Order ids are unique, so counts per client id add up to those per name.
    """
    measures = [F.sum("total_sum").alias("revenue"), F.count("order_id").alias("orders")]
    return orders_per_client_id(store, period, measures, []).groupBy("client").agg(
        F.sum("revenue").cast(REVENUE).alias("total_revenue"), F.sum("orders").alias("orders_count"))


def revenue_by_item(lines: DataFrame) -> DataFrame:
    """``item, total_revenue, orders_count`` from the line view; an order counts once per item."""
    return lines.groupBy("item").agg(
        F.sum("line_total").alias("total_revenue"),
        F.count_distinct("order_id").alias("orders_count"))


def registers_log2(rsd: float) -> int:
    """The size of a HyperLogLog sketch whose relative standard error is ``rsd`` or less, as a power of two."""
    return min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))


def revenue_by_client_approx(store: Store, period: DayRange = ALL_HISTORY, rsd: float = 0.01) -> DataFrame:
    """As :func:`revenue_by_client`, orders counted by sketches (relative standard error ``rsd``).

    An order that stands in several rows counts once.
    """
    measures = [F.sum("total_sum").alias("revenue"),
                F.hll_sketch_agg("order_id", registers_log2(rsd)).alias("orders")]
    return orders_per_client_id(store, period, measures, []).groupBy("client").agg(
        F.sum("revenue").cast(REVENUE).alias("total_revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_count"))


def revenue_by_item_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`revenue_by_item`, orders counted by sketches (relative standard error ``rsd``)."""
    return lines.groupBy("item").agg(
        F.sum("line_total").alias("total_revenue"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", registers_log2(rsd))).alias("orders_count"))


def abc_classes(revenue: DataFrame, key: str, cumulative: str = "rounded") -> DataFrame:
    """Add ``revenue_share, cumulative_share, abc_category`` to per-key revenue.

    ``revenue`` has ``key`` (unique) and ``total_revenue``.  The grand total is one
    row, joined by broadcast.
    """
    if cumulative not in ("rounded", "exact"):
        raise ValueError(f"cumulative must be 'rounded' or 'exact', not {cumulative!r}")
    # one row per client or item: written, so the grand total and the ranking read
    # the aggregate instead of recomputing it from the facts
    revenue = materialize(revenue, "revenue")
    grand = revenue.agg(F.sum("total_revenue").alias("_grand"))
    # `grand` is a single row
    with_share = (revenue.crossJoin(F.broadcast(grand))
                  .withColumn("revenue_share", percent_half_even(F.col("total_revenue"), F.col("_grand")).cast(SHARE)))
    if cumulative == "rounded":
        ranked = ranked_running_sums(with_share, "total_revenue", key,
                                     {"cumulative_share": "revenue_share"})
        ranked = ranked.withColumn("cumulative_share", F.col("cumulative_share").cast(SHARE))
    else:
        ranked = ranked_running_sums(with_share, "total_revenue", key,
                                     {"_running": "total_revenue"})
        ranked = ranked.withColumn(
            "cumulative_share", percent_half_even(F.col("_running"), F.col("_grand")).cast(SHARE))
    return ranked.withColumn("abc_category", abc_category("cumulative_share")).drop("_grand", "_running")


def abc_clients(store: Store, period: DayRange, cumulative: str = "rounded") -> DataFrame:
    """Clients by order revenue in ``period``: ``client, total_revenue, orders_count,
    revenue_share, cumulative_share, abc_category, avg_order_value``, highest revenue first."""
    rev = revenue_by_client(store, period)
    out = abc_classes(rev, "client", cumulative).withColumn(
        "avg_order_value",
        half_even_ratio(F.col("total_revenue"), F.col("orders_count")).cast("decimal(24,2)"))
    return out.select("client", "total_revenue", "orders_count", "revenue_share",
                      "cumulative_share", "abc_category", "avg_order_value").orderBy(
        F.col("total_revenue").desc(), F.col("client").asc())


def abc_goods(store: Store, period: DayRange, cumulative: str = "rounded") -> DataFrame:
    """Item labels by line revenue in ``period``: ``item, total_revenue, orders_count,
    revenue_share, cumulative_share, abc_category``, highest revenue first."""
    rev = revenue_by_item(line_view(store, period))
    out = abc_classes(rev, "item", cumulative)
    return out.select("item", "total_revenue", "orders_count", "revenue_share",
                      "cumulative_share", "abc_category").orderBy(
        F.col("total_revenue").desc(), F.col("item").asc())


# Reference SQL (DuckDB): lifetime revenue, and ABC classes over the 30 days
# before midnight after the latest stored order date.
REVENUE_BY_CLIENT_SQL = f"""
SELECT client, CAST(sum(total_sum) AS DECIMAL(24,2)) AS total_revenue, count(DISTINCT order_id) AS orders_count
FROM ({sqltext.ORDER_VIEW}) GROUP BY client
"""
REVENUE_BY_ITEM_SQL = f"""
SELECT item, CAST(sum(line_total) AS DECIMAL(24,2)) AS total_revenue, count(DISTINCT order_id) AS orders_count
FROM ({sqltext.LINE_VIEW}) GROUP BY item
"""
ABC_CLIENTS_SQL = sqltext.abc_sql(sqltext.ORDER_VIEW, "client", "total_sum", "rounded", True)
ABC_CLIENTS_EXACT_SQL = sqltext.abc_sql(sqltext.ORDER_VIEW, "client", "total_sum", "exact", True)
ABC_GOODS_SQL = sqltext.abc_sql(sqltext.LINE_VIEW, "item", "line_total", "rounded", False)
ABC_GOODS_EXACT_SQL = sqltext.abc_sql(sqltext.LINE_VIEW, "item", "line_total", "exact", False)
