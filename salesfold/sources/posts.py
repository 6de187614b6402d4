"""The raw change feed: JSON bodies as received, split into order records.

A well-formed body is a non-empty JSON array of order records.  Bodies are
parsed once into Spark's ``VARIANT`` type (``try_parse_json``), which keeps the
difference between a missing key and a JSON ``null``, the JSON type of every
value, and numbers as exact decimals.  Of a key that an object repeats, the last
value counts.  Record positions come from
``posexplode`` and carry meaning: within a post, later records win.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Body outcomes of the parse.
BODY_OK = "ok"
BODY_NOT_JSON = "body is not valid JSON"
BODY_NOT_ARRAY = "body is not a JSON array"
BODY_EMPTY = "body is an empty JSON array"

#: Bytes of stored posts for each task that parses them.
PARSE_BYTES = 32 << 20
#: Bytes of body text for each task that cuts them in Python, which holds a task's posts several times over.
CUT_BYTES = 16 << 20


def distinct_posts(posts: DataFrame, least_parts: int = 1) -> DataFrame:
    """One row per ``post_id``: repeated deliveries of a post are exact copies.

    The posts are hash-partitioned by ``post_id`` first, into one part per core of
    the cluster (``defaultParallelism``), or more for a large feed.  Parsing JSON
    costs far more CPU than the bytes suggest, so the partition count is fixed here rather than
    left to adaptive coalescing (which sizes partitions by bytes and would parse
    everything in a task or two); the de-duplication reuses that partitioning,
    so there is one shuffle.  There are at least ``least_parts`` parts.
    """
    size = posts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    needed = size // PARSE_BYTES if size < 1 << 60 else 1  # an unknown size is reported as a huge one
    parts = max(posts.sparkSession.sparkContext.defaultParallelism, needed, least_parts)
    return posts.repartition(parts, "post_id").dropDuplicates(["post_id"])


def parse_bodies(posts: DataFrame) -> DataFrame:
    """Add ``records`` (``array<variant>``, NULL unless the body is a JSON array) and ``body_status``.

    The session's parser is set to take the last value of a repeated key; by default it
    would refuse the body.
    """
    posts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json("body")
    arr = F.try_variant_get(v, "$", "array<variant>")
    parsed = posts.select("post_id", "received_at", v.alias("_v"), arr.alias("records"))
    status = (F.when(F.col("_v").isNull(), F.lit(BODY_NOT_JSON))
              .when(F.col("records").isNull(), F.lit(BODY_NOT_ARRAY))
              .when(F.size("records") == 0, F.lit(BODY_EMPTY))
              .otherwise(F.lit(BODY_OK)))
    return parsed.select("post_id", "received_at", "records", status.alias("body_status"))


_SPACE = re.compile(r"[ \t\n\r]*")
_decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode


def element_texts(body: str) -> list[str]:
    """The text of each element of a JSON array, exactly as it stands in ``body``."""
    out, at = [], _SPACE.match(body, body.index("[") + 1).end()
    while body[at] != "]":
        end = _decode(body, at)[1]
        out.append(body[at:end])
        at = _SPACE.match(body, end).end()
        if body[at] == ",":
            at = _SPACE.match(body, at + 1).end()
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def _element_texts(bodies: pd.Series) -> pd.Series:
    return bodies.map(element_texts, na_action="ignore")


def parse_order_posts(posts: DataFrame) -> DataFrame:
    """``post_id, received_at, pos, record``: each element of each non-empty array body as JSON text.

    The text is cut from the body, since Spark's parsers round numbers of more than 38 digits.
    The posts are dealt out by the length of their texts, which stored files don't tell: JSON
    compresses well.  So a task's memory does not grow with the feed.
    """
    text = posts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    posts = distinct_posts(posts, least_parts=text // CUT_BYTES)
    posts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    kind = F.schema_of_variant(F.try_parse_json("body"))
    arrays = posts.select("post_id", "received_at", F.when(kind.startswith("ARRAY"), F.col("body")).alias("body"))
    return (arrays.select("post_id", "received_at", F.posexplode(_element_texts("body")).alias("pos", "record"))
            .select("post_id", "received_at", F.col("pos").cast("int").alias("pos"), "record"))


def archive_rows(posts: DataFrame) -> DataFrame:
    """``post_id, received_at, received_date, body``: one row per post, body unchanged."""
    return distinct_posts(posts).select(
        "post_id", "received_at", utc_date("received_at").alias("received_date"), "body")


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    local = F.col(ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local))
