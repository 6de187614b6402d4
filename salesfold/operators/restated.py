"""Monthly client sales, and what a change feed restates in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.functions.periods import month_start

FIGURES = ("orders", "revenue")


def monthly_sales(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """``client, month, orders, revenue`` per client name and month of the order date.

    Orders are counted per client id first, so only those counts are joined with the names.
    """
    per_id = orders.groupBy("client_id", month_start("date").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total_sum").alias("revenue"))
    return (per_id.join(clients.select("client_id", F.col("client_name").alias("client")), "client_id")
            .groupBy("client", "month")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(24,2)").alias("revenue")))


def refresh_monthly_sales(before: DataFrame, stored: DataFrame, current: DataFrame, clients: DataFrame) -> DataFrame:
    """The monthly table ``before`` brought up to date after some orders changed.

    ``stored`` and ``current`` are the changed orders as they were and as they are now.  Their difference is
    added to the table, so no other order is read.  ``clients`` names all clients of either.
    """
    less = monthly_sales(stored, clients).select("client", "month", *[(-F.col(c)).alias(c) for c in FIGURES])
    both = before.unionByName(less).unionByName(monthly_sales(current, clients))
    return (both.groupBy("client", "month")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(24,2)").alias("revenue"))
            .where("orders > 0"))


def restated_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """``client, month`` and the figures before and after, where the monthly tables differ.

    A client's month that one of the tables lacks has zeros there.
    """
    sides = before.select("client", "month", *[F.col(c).alias(f"{c}_before") for c in FIGURES]).join(
        after.select("client", "month", *[F.col(c).alias(f"{c}_after") for c in FIGURES]), ["client", "month"], "full")
    columns = [f"{c}_{side}" for side in ("before", "after") for c in FIGURES]
    return (sides.select("client", "month", *[F.coalesce(c, F.lit(0)).cast(sides.schema[c].dataType).alias(c) for c in columns])
            .where("orders_before <> orders_after or revenue_before <> revenue_after"))
