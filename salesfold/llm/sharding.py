"""Sharding by extendible hashing: shards split on one more hash bit until they fit."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfold.sources.store import materialize

KEY_BITS, ROW_BITS = 40, 23
BITS = KEY_BITS + ROW_BITS


def _prefix(path: str, bits: int) -> Column:
    return F.shiftright(path, BITS - bits)


def _leaves(cells: DataFrame, above: int, bits: int, limit: int) -> DataFrame:
    """``cell, depth, shard_bytes``: the shard each cell belongs to, null depth if it must split on.

    A bucket's bytes only fall as it splits, so a cell's shard is its shallowest
    prefix that fits the limit.
    """
    prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(above), F.lit(bits)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    buckets = prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    fits = (F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == BITS)
    return (prefixes.select("cell", "depth", "prefix").join(buckets, ["depth", "prefix"])
            .groupBy("cell").agg(F.min(F.when(fits, F.struct("depth", "bytes"))).alias("leaf"))
            .select("cell", "leaf.depth", F.col("leaf.bytes").alias("shard_bytes")))


def assign_shards(docs: DataFrame, key: str = "doc_id", limit: int = 64 << 20) -> DataFrame:
    """``key``, ``n_bytes``, ``shard``, ``depth`` and ``shard_bytes`` of every row of ``docs``.

    ``n_bytes`` is the text's size in UTF-8, 0 for a null text.  A row's place is a path of hash bits:
    40 from ``key``, then 23 from the row's own number, which only rows that
    share a key ever reach.  A shard is the prefix of ``depth`` bits, written as
    text; only buckets over ``limit`` bytes split on another bit, so shards fit
    the limit whatever the keys are.  A single larger document has a shard alone.
    An empty table has no shards.
    """
    path = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - KEY_BITS), ROW_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - ROW_BITS))
    rows = materialize(docs.select(F.col(key), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
                                   .alias("n_bytes"), path.alias("path")), "shard-paths")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    # The first look goes four bits below an even split; only what is still too large there is looked at again.
    above, bits = 0, min(BITS, math.ceil(math.log2(max(1, total / limit))) + 4)
    placed, pending = [], rows
    while True:
        cells = pending.groupBy(_prefix("path", bits).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        leaves = materialize(_leaves(cells, above, bits, limit), "shard-directory")
        found = pending.withColumn("cell", _prefix("path", bits)).join(leaves, "cell").drop("cell")
        placed.append(found.where("depth is not null"))
        if bits == BITS or leaves.where("depth is null").isEmpty():
            break
        pending = found.where("depth is null").drop("depth", "shard_bytes")
        above, bits = bits + 1, min(BITS, bits + 8)
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    shard = F.expr(f"if(depth = 0, '', lpad(bin(shiftright(path, {BITS} - depth)), depth, '0'))")
    return out.select(F.col(key), "n_bytes", shard.alias("shard"), "depth", "shard_bytes")
