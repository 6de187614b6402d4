"""Order batches as clients send them: one JSON file each, read as posts of the change feed.

A file is one post, whatever its size and layout.  A receiver names files
``<arrival>-<post id>.json``, the arrival in microseconds since 1970 (UTC).  Of a file with
another name, the time of its last change counts as its arrival, and a hash of its path as its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECEIVED_NAME = r"/(\d{1,18})-(\d{1,18})\.json$"


def _as_posts(files: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    arrival, number = (F.regexp_extract(path, RECEIVED_NAME, i) for i in (1, 2))
    is_named = path.rlike(RECEIVED_NAME)
    return files.select(
        F.when(is_named, number.try_cast("bigint")).otherwise(F.xxhash64(path)).alias("post_id"),
        F.when(is_named, F.timestamp_micros(arrival.try_cast("bigint")))
        .otherwise(F.col("_metadata.file_modification_time")).alias("received_at"),
        F.col("value").alias("body"))


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """``post_id, received_at, body`` of a file, or of every file in a folder and the folders below it."""
    return _as_posts(spark.read.text(path, wholetext=True, recursiveFileLookup=True))


def stream_order_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The files that land in ``folder`` as a stream of posts, oldest first, each file once."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _as_posts(reader.text(folder, wholetext=True, recursiveFileLookup=True))
