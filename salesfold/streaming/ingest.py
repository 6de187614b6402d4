"""Continuous ingest of change posts into the store.

The feed arrives as a stream of ``(post_id, received_at, body)`` rows in
arrival order.  ``dropDuplicates("post_id")`` (checkpointed streaming state)
passes each post once, however often it is delivered.  Each micro-batch is
validated and adds a version that holds only what the batch brings:

* ``order_changes`` and ``line_changes`` — the accepted records and lines;
* ``post_outcomes`` — one row per post of the batch: accepted, or the position
  and reason of its rejection (the ingest's reply);
* ``quarantine`` — the raw rows of rejected posts, which change no table;
* ``daily_changes`` — what each post adds to the order count and revenue of each
  day, for a live dashboard.

A reader merges the changes since the last full copy of the store into it, with the same
merges as a replay.  Every ``fold_after`` batches the version also gets such a full copy, so
that readers never merge more than that.

There is no watermark: a correction to an order of any age must apply.  A post that is delivered
after later ones is ranked by its own arrival among the changes since the last full copy; the daily figures
count it as the newest until then.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesfold import schemas
from salesfold.functions.periods import parse_day
from salesfold.operators.changes import ChangeFeed
from salesfold.operators.history import daily_changes, order_history
from salesfold.plans.replay import apply_changes, mark_committed
from salesfold.sources.store import Store, path_exists, read_store, write_store
from salesfold.streaming import state

ORDER_CHANGES = "order_changes"
LINE_CHANGES = "line_changes"
DAILY_CHANGES = "daily_changes"
OUTCOMES = "post_outcomes"
QUARANTINE = "quarantine"
FOLD_AFTER = 50


def daily_figures(orders: DataFrame) -> DataFrame:
    """``date, order_count, daily_total`` per day with orders."""
    return orders.groupBy("date").agg(F.count("*").alias("order_count"),
                                      F.sum("total_sum").alias("daily_total"))


class Versions(NamedTuple):
    """The last full copy of the store, and the folders of the versions since."""

    full: str
    since: list[str]

    def changes(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(*[os.path.join(f, f"{name}.parquet") for f in self.since])

    def store(self, spark: SparkSession) -> Store:
        store = read_store(spark, self.full)
        if not self.since:
            return store
        return apply_changes(store, self.changes(spark, ORDER_CHANGES), self.changes(spark, LINE_CHANGES))


def versions_before(spark: SparkSession, state_dir: str, base_dir: str, batch_id: int | None = None) -> Versions:
    """What a reader of the store needs, as of before ``batch_id`` (now, when None)."""
    since: list[str] = []
    for version, folder in reversed(state.committed_versions(spark, state_dir).items()):
        if batch_id is None or version < batch_id:
            if path_exists(spark, os.path.join(folder, "order_headers.parquet")):
                return Versions(folder, since[::-1])
            since.append(folder)
    return Versions(base_dir, since[::-1])


def apply_batch(base_dir: str, state_dir: str, fold_after: int = FOLD_AFTER):
    """The ``foreachBatch`` function: add the version of one micro-batch of distinct posts."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in state.committed_versions(spark, state_dir):
            return  # stopped after the commit, before the stream noted its progress
        before = versions_before(spark, state_dir, base_dir, batch_id)
        store = before.store(spark)
        feed = ChangeFeed(batch, store.products)
        folder = state.new_version_dir(state_dir, batch_id)

        def write(df: DataFrame, name: str) -> None:
            df.write.parquet(os.path.join(folder, f"{name}.parquet"))

        write(feed.accepted_records, ORDER_CHANGES)
        write(feed.accepted_lines, LINE_CHANGES)
        write(feed.status, OUTCOMES)
        write(feed.rejected_posts(), QUARANTINE)
        records = spark.read.parquet(os.path.join(folder, f"{ORDER_CHANGES}.parquet"))
        touched = store.orders.join(records.select("order_id").distinct(), "order_id", "left_semi")
        write(daily_changes(order_history(touched, records)), DAILY_CHANGES)
        if len(before.since) + 1 >= fold_after:
            write_store(before._replace(since=[*before.since, folder]).store(spark), folder)
        mark_committed(spark, folder)
        feed.unpersist()

    return run


def start_order_ingest(posts: DataFrame, base_dir: str, state_dir: str, checkpoint_dir: str,
                       available_now: bool = False, processing_time: str | None = None,
                       fold_after: int = FOLD_AFTER) -> StreamingQuery:
    """Start applying a stream of posts to the store under ``base_dir``.

    ``posts`` is a streaming DataFrame with the feed's columns.  Versions are
    written under ``state_dir``; progress and the de-duplication state live in
    ``checkpoint_dir``, so a restarted query resumes after the last committed
    micro-batch without applying a post twice or skipping one.
    """
    deduped = posts.select("post_id", "received_at", "body").dropDuplicates(["post_id"])
    writer = deduped.writeStream.foreachBatch(apply_batch(base_dir, state_dir, fold_after)).option(
        "checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_post_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir``, oldest first."""
    return (spark.readStream.schema(schemas.POSTS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def current_store(spark: SparkSession, state_dir: str, base_dir: str) -> Store:
    """The store after all committed batches (the base tables before the first one)."""
    return versions_before(spark, state_dir, base_dir).store(spark)


def current_daily_sales(spark: SparkSession, state_dir: str, base_dir: str,
                        date_from=None, date_to=None) -> DataFrame:
    """``date, order_count, daily_total`` after all committed batches, optionally
    within an inclusive date range."""
    versions = versions_before(spark, state_dir, base_dir)
    daily = daily_figures(read_store(spark, versions.full).orders)
    if versions.since:
        changes = versions.changes(spark, DAILY_CHANGES).select(*daily.columns)
        daily = (daily.unionByName(changes).groupBy("date")
                 .agg(*[F.sum(c).cast(daily.schema[c].dataType).alias(c) for c in daily.columns[1:]])
                 .where("order_count > 0"))
    if date_from is not None:
        daily = daily.where(F.col("date") >= F.lit(parse_day(date_from)))
    if date_to is not None:
        daily = daily.where(F.col("date") <= F.lit(parse_day(date_to)))
    return daily


def post_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per-post outcomes of every committed batch."""
    folders = state.committed_versions(spark, state_dir).values()
    if not folders:
        return spark.createDataFrame([], "post_id bigint, received_at timestamp, accepted boolean, "
                                         "reject_pos int, reason string")
    return spark.read.parquet(*[os.path.join(f, f"{OUTCOMES}.parquet") for f in folders])
