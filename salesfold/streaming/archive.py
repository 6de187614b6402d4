"""Raw archive of the change feed, by receipt day.

Every post is kept exactly as received, malformed bodies included, as JSON
lines ``{post_id, received_at, body}`` under ``received_date=<day>/`` folders.
The JSON writer escapes the body, so reading the archive returns it byte for
byte.  The streaming variant drops repeated deliveries with checkpointed
``dropDuplicates("post_id")`` state and writes through the file sink, whose
commit log makes the archive exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesfold.sources.posts import archive_rows, utc_date
from salesfold.sources.store import path_exists

# Microsecond timestamps with offset, so received_at survives the round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_date", T.DateType()),
])


def archive_posts(posts: DataFrame, archive_dir: str) -> None:
    """Archive each distinct post that ``archive_dir`` does not hold yet (batch).

    A post delivered again keeps its time of receipt, so only the folders of the new
    posts' receipt days are read; the list of days is broadcast when it is small.
    """
    rows = archive_rows(posts)
    if path_exists(posts.sparkSession, archive_dir):
        days = rows.select("received_date").distinct()
        held = (read_archive(posts.sparkSession, archive_dir).join(days, "received_date", "left_semi")
                .select("post_id"))
        rows = rows.join(held, "post_id", "left_anti")
    (rows.write.mode("append").partitionBy("received_date")
     .option("timestampFormat", TIMESTAMP_FORMAT).json(archive_dir))


def start_archive(posts: DataFrame, archive_dir: str, checkpoint_dir: str,
                  available_now: bool = False) -> StreamingQuery:
    """Archive a stream of posts, each post once."""
    rows = (posts.dropDuplicates(["post_id"])
            .select("post_id", "received_at", utc_date("received_at").alias("received_date"), "body"))
    writer = (rows.writeStream.format("json").partitionBy("received_date")
              .option("timestampFormat", TIMESTAMP_FORMAT)
              .option("path", archive_dir).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """``post_id, received_at, received_date, body`` from an archive folder."""
    return (spark.read.schema(ARCHIVE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(archive_dir)
            .select("post_id", "received_at", "received_date", "body"))
