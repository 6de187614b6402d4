"""Every state that orders have had, with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ("client_id", "date", "total_sum", "price_type")


def order_history(orders: DataFrame, records: DataFrame) -> DataFrame:
    """``order_id, version, post_id, valid_from, valid_to, ended_by`` and the values of each state of each order.

    ``records`` are accepted change records.  An order's first state is its stored row, without
    ``post_id`` and ``valid_from``; each post that confirms it adds one, even when no
    value changed.  A state ends (``valid_to``) when the next post (``ended_by``) confirms or deletes the order.  Versions
    count from 1 and go on after a delete.  The states without an end are the current orders.

    Orders that no record names are passed through without a shuffle.
    """
    sent = F.struct(F.col("pos"), *STATE)
    touched = (records.where(F.col("order_id").isNotNull()).groupBy("order_id", "received_at", "post_id")
               .agg(F.max(F.when(F.col("confirmed"), sent)).alias("state")))
    keys = touched.select("order_id").distinct()
    stored = orders.join(keys, "order_id", "left_semi").select(
        "order_id", F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("post_id"),
        F.struct(F.lit(-1).alias("pos"), *STATE).alias("state"))
    steps = Window.partitionBy("order_id").orderBy("received_at", "post_id")  # nulls first
    changed = (stored.unionByName(touched)
               .withColumns({"valid_to": F.lead("received_at").over(steps), "ended_by": F.lead("post_id").over(steps)})
               .where(F.col("state").isNotNull())
               .select("order_id", F.row_number().over(steps).alias("version"), "post_id",
                       F.col("received_at").alias("valid_from"), "valid_to", "ended_by", *[f"state.{c}" for c in STATE]))
    same = orders.join(keys, "order_id", "left_anti").select(
        "order_id", F.lit(1).alias("version"), F.lit(None).cast("bigint").alias("post_id"),
        *[F.lit(None).cast("timestamp").alias(c) for c in ("valid_from", "valid_to")],
        F.lit(None).cast("bigint").alias("ended_by"), *STATE)
    return changed.unionByName(same)


def orders_as_of(history: DataFrame, moment: F.Column) -> DataFrame:
    """The states that were valid at ``moment``: what a report run then would have read."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def daily_changes(history: DataFrame) -> DataFrame:
    """``post_id, received_at, date, order_count, daily_total``: what each post adds to a day's figures.

    A state of an order adds to its day when it begins and takes the same away when it ends.  Summed
    up to any post, the changes give the daily figures after it, less those of the stored orders.
    """
    begun = history.where(F.col("post_id").isNotNull()).select(
        "post_id", F.col("valid_from").alias("received_at"), "date", F.lit(1).alias("n"), "total_sum")
    ended = history.where(F.col("ended_by").isNotNull()).select(
        F.col("ended_by").alias("post_id"), F.col("valid_to").alias("received_at"), "date", F.lit(-1).alias("n"),
        (-F.col("total_sum")).alias("total_sum"))
    return (begun.unionByName(ended).groupBy("post_id", "received_at", "date")
            .agg(F.sum("n").alias("order_count"), F.sum("total_sum").alias("daily_total"))
            .where("order_count <> 0 or daily_total <> 0"))
