"""Replaying the change feed into the store, and applying a single post.

:func:`replay_feed` applies every accepted post in arrival order in one pass
(the merges rank changes per key instead of looping over posts), which is what
a nightly catch-up or a backfill after an outage runs.  :func:`apply_post`
applies one post, as the live ingest does.  :func:`commit_store` writes the four
tables of a new version together and marks the version complete only after all
four are written, so a reader never sees half a version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold.functions.periods import month_start
from salesfold.operators import merge
from salesfold.operators.changes import ChangeFeed
from salesfold.sources.store import Store, materialize, read_store, write_store

COMMIT_MARKER = "_version_committed"


def apply_changes(store: Store, recs: DataFrame, lines: DataFrame, replace_lines: bool = False) -> Store:
    """The store after accepted change records and their lines, of one post or many."""
    # one row per changed order; both fact merges read it, so it is computed once
    outcomes = materialize(merge.order_outcomes(recs), "order-outcomes")
    return Store(
        clients=merge.register_clients(store.clients, recs),
        products=merge.register_products(store.products, lines),
        orders=merge.merge_orders(store.orders, recs, outcomes=outcomes),
        lines=merge.merge_lines(store.lines, recs, lines, replace_lines=replace_lines, outcomes=outcomes),
    )


def replay_feed(store: Store, feed: ChangeFeed, replace_lines: bool = False) -> Store:
    """The store after every accepted post of ``feed``, in arrival order."""
    return apply_changes(store, feed.accepted_records, feed.accepted_lines, replace_lines)


def apply_post(store: Store, feed: ChangeFeed, post_id: int, replace_lines: bool = False) -> Store:
    """The store after one accepted post: deletes first, then registrations and upserts."""
    accepted = feed.status.where((F.col("post_id") == F.lit(post_id)) & F.col("accepted")).count()
    if accepted == 0:
        raise ValueError(f"post {post_id} is not an accepted post of this feed")
    one = feed.for_post(post_id)
    return apply_changes(store, one.records, one.lines, replace_lines)


def commit_store(store: Store, out_dir: str) -> str:
    """Write the four tables under ``out_dir`` and then the commit marker; returns ``out_dir``.

    A folder that holds tables already is refused, so a reader never meets a
    marker beside half-replaced tables.
    """
    write_store(store, out_dir)
    mark_committed(store.orders.sparkSession, out_dir)
    return out_dir


def ingest_feed(store: Store, feed: ChangeFeed, out_dir: str) -> DataFrame:
    """Apply a feed and commit the resulting tables in ``out_dir``; returns each post's outcome.

    Beside them lie ``post_outcomes`` (``post_id, accepted, reject_pos, reason``) and the
    ``quarantine`` of rejected posts, as received, which change no table.
    """
    outcomes = feed.status.select("post_id", "accepted", "reject_pos", "reason")
    feed.rejected_posts().write.parquet(os.path.join(out_dir, "quarantine.parquet"))
    outcomes.write.parquet(os.path.join(out_dir, "post_outcomes.parquet"))
    commit_store(replay_feed(store, feed), out_dir)
    return outcomes


def mark_committed(spark: SparkSession, out_dir: str) -> None:
    """Declare the version in ``out_dir`` complete."""
    spark.range(1).selectExpr("current_timestamp() AS committed_at").write.parquet(os.path.join(out_dir, COMMIT_MARKER))


def read_committed(spark: SparkSession, out_dir: str) -> Store:
    """Read a version written by :func:`commit_store`; fails if it was never completed."""
    spark.read.parquet(os.path.join(out_dir, COMMIT_MARKER)).schema  # raises when absent
    return read_store(spark, out_dir)


def affected_report_months(feed: ChangeFeed, orders: DataFrame) -> DataFrame:
    """``month, touched_orders, deleted_orders``: months whose figures the feed changes.

    A record touches the month of its order's stored date (when stored) and, if
    confirmed, the month of its own date.
    """
    recs = feed.accepted_records.where(F.col("order_id").isNotNull()).select("order_id", "confirmed", "date")
    stored = orders.select("order_id", F.col("date").alias("stored_date"))
    at_stored = recs.join(stored, "order_id", "inner").select(
        month_start("stored_date").alias("month"), "order_id", (~F.col("confirmed")).alias("is_delete"))
    at_new = recs.where(F.col("confirmed")).select(
        month_start("date").alias("month"), "order_id", F.lit(False).alias("is_delete"))
    return (at_stored.unionByName(at_new).groupBy("month")
            .agg(F.count_distinct("order_id").alias("touched_orders"),
                 F.count_distinct(F.when(F.col("is_delete"), F.col("order_id"))).alias("deleted_orders"))
            .orderBy("month"))


def stale_order_lines(feed: ChangeFeed, final_lines: DataFrame) -> DataFrame:
    """Lines numbered above the line count of their order's winning re-send.

    ``order_id, line_no, sku, total, post_id`` (the winning record's post).
    """
    winners = merge.order_outcomes(feed.accepted_records).where(F.col("win.confirmed")).select(
        "order_id", F.col("win.r.p").alias("post_id"), F.col("win.r.pos").alias("pos"))
    sizes = feed.accepted_lines.groupBy("order_id", "post_id", "pos").agg(F.max("line_no").alias("n"))
    counts = winners.join(sizes, ["order_id", "post_id", "pos"], "inner")
    return (final_lines.join(counts, "order_id", "inner")
            .where(F.col("line_no") > F.col("n"))
            .select("order_id", "line_no", "sku", "total", "post_id"))


def largest_accepted_post(feed: ChangeFeed) -> int:
    """The accepted post that exercises a merge most: one with deletes if any, then the most records."""
    stats = (feed.accepted_records.groupBy("post_id")
             .agg(F.count("*").alias("n"), F.count(F.when(~F.col("confirmed"), 1)).alias("d")))
    row = stats.orderBy((F.col("d") > 0).desc(), F.col("n").desc(), F.col("post_id")).first()
    if row is None:
        raise ValueError("the feed has no accepted post")
    return int(row.post_id)
