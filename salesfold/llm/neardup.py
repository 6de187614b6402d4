"""Near-duplicate groups: MinHash banding, exact confirmation, connected components.

Documents with the same shingles form a class, and only one of each class goes
on.  Classes that share a band are candidates.  In two turns each is compared
with the pivot of each of its bands, which joins most groups however large they
are; a last turn compares, within a band, all classes that are still in different
components.  Sketches of the sets rule out nearly all pairs that are no links.  Every link is confirmed on full shingle sets, so the components are
those of all links among candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfold.sources.store import materialize

BANDS, ROWS = 28, 5
HASHES = BANDS * ROWS
WORDS_KNOWN = 500_000
PIVOT_TURNS = 2
PARITY_BITS = 1024
#: Classes of a band that one cell of the last turn compares with as many others.
PER_CELL = 256

_RANDOM = np.random.Generator(np.random.PCG64(2024))
FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """The hashed set of a text's word shingles; hashes of frequent words are remembered."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII space splits
        if not words:
            return np.zeros(0, dtype=np.uint64)
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > WORDS_KNOWN:
                self.known.clear()
                new = set(words)
            self.known.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
        hashes = np.fromiter(map(self.known.__getitem__, words), dtype=np.uint64, count=len(words))
        n = min(self.words, len(words))
        rolled = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            rolled = (rolled ^ hashes[i:len(words) - n + 1 + i]) * MIX
            rolled ^= rolled >> np.uint64(29)
        return np.unique(rolled)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over the set, upper 32 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = FACTORS[:, None] * shingles[at:at + 4096] + SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least >> np.uint64(32)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of ``PARITY_BITS`` cells.

    Two sets' parities differ in no more cells than the sets do in shingles.
    """
    cells = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, same`` (a digest of the set), ``bands``, ``bits`` (two of each minimum) and ``parity``."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler(words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle(text)
                if not len(found):
                    rows.append((doc_id, 0, None, None, None, None))
                    continue
                least = minima(found)
                bands = [xxhash.xxh3_64_intdigest(b.tobytes(), seed=i) - (1 << 63)
                         for i, b in enumerate(least.reshape(BANDS, ROWS))]
                bits = np.packbits(np.concatenate([least & np.uint64(1), least >> np.uint64(1) & np.uint64(1),
                                                   np.zeros(-2 * HASHES % 64, dtype=np.uint64)]).astype(np.uint8))
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), bands, bits.view(np.int64),
                             parities(found)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same", "bands", "bits", "parity"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        sign, "doc_id bigint, n_shingles bigint, same binary, bands array<bigint>, bits array<bigint>, "
              "parity array<bigint>")


def _differing(a: str, b: str, sketch: str, words: int) -> Column:
    """In how many bits two classes' sketches of ``words`` 64-bit words differ."""
    return sum((F.bit_count(F.col(f"{a}.{sketch}")[i].bitwiseXOR(F.col(f"{b}.{sketch}")[i])) for i in range(words)),
               F.lit(0))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches leave room for a link.

    Linked sets differ in at most (100 - percent) / (100 + percent) of their summed
    sizes, so sizes and parities never rule out a link.  Two bits per minimum agree at
    (1 + similarity) / 2 on average; the margin is five standard deviations.
    """
    n = 2 * HASHES
    matched, unmatched = percent / 100, 1 - percent / 100
    spread = (HASHES * (4 * matched + 1.5 * unmatched - (2 * matched + unmatched) ** 2)) ** 0.5
    sizes = 100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")
    apart = (100 + percent) * _differing(a, b, "parity", PARITY_BITS // 64)
    return (sizes & (apart <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n")))
            & (_differing(a, b, "bits", -(-n // 64)) <= n * unmatched / 2 + 5 * spread))


def confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets overlap by ``percent`` of their union."""

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler(words)
        for batch in batches:
            keep = []
            for one, other in zip(batch["text_a"], batch["text_b"]):
                x, y = shingle(one), shingle(other)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[keep, ["a", "b"]]

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(docs.select(F.col("doc_id").cast("bigint"), "text").join(wanted, "doc_id", "left_semi"),
                        "candidate-texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(linked, "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` of every node of ``links`` (a, b): the least node reachable.

    Alternates large-star (a node's larger neighbours move to its least one) and
    small-star (its smaller ones do) until each component is a star.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        edges = materialize(small, "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct())


def _still_open(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``band, id, component, crowd`` of bands whose ``crowd`` classes lie in more than one component."""
    members = members.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    split = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("crowd"))
             .where("low < high").select("band", "crowd"))
    return members.join(split, "band")


def _pivot_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Each class with the pivots of its bands that lie in other components.

    A band's pivot is its first class in an order that changes with band and ``turn``.
    """
    order = F.struct(F.xxhash64("id", "band", F.lit(turn)), "id", "component")
    pivots = members.groupBy("band").agg(F.min(order).alias("p")).select(
        "band", F.col("p.id").alias("pivot"), F.col("p.component").alias("other"))
    return (members.join(pivots, "band").where("component <> other")
            .select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct())


def _dealt(known: DataFrame, percent: int, per_cell: int) -> tuple[DataFrame, DataFrame]:
    """The classes of each band as two sides that meet in cells (``band, level, row, col``).

    Linked sets differ in size by one level at most.  The first side stands at its own
    level, the second also at the next one.  A crowded band is cut into blocks of about
    ``per_cell`` classes, and every pair of blocks is a cell, so each pair of classes that
    may be linked by size meets in one cell: of different levels once, of one level twice
    (either way round).
    """
    step = math.log(100 / percent) + 1e-9  # a little wider, against rounding at the borders
    blocks = F.ceil(F.col("crowd") / per_cell)
    own, every = F.pmod(F.xxhash64("id"), blocks), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    known = known.withColumn("own_level", F.floor(F.log(F.col("n").cast("double")) / step))
    first = known.select("*", F.col("own_level").alias("level"), own.alias("row"), every.alias("col"))
    second = (known.select("*", own.alias("col"), every.alias("row"))
              .select("*", F.explode(F.array("own_level", F.col("own_level") + 1)).alias("level")))
    return first, second


def _near_pairs(pairs: DataFrame | None, members: DataFrame, nodes: DataFrame, percent: int,
                per_cell: int = PER_CELL) -> DataFrame:
    """Those of ``pairs``, or of all pairs across components within a band, that may be links."""
    may_link = _may_link("x", "y", percent)
    if pairs is not None:
        return (pairs.join(nodes.alias("x"), F.col("a") == F.col("x.id"))
                .join(nodes.alias("y"), (F.col("b") == F.col("y.id")) & may_link).select("a", "b"))
    first, second = _dealt(members.join(nodes, "id"), percent, per_cell)
    same_cell = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("band", "level", "row", "col")]
    once = (F.col("x.own_level") > F.col("y.own_level")) | (F.col("x.id") > F.col("y.id"))
    return (first.alias("x").join(second.alias("y"), [*same_cell, once & (F.col("x.component") != F.col("y.component"))
                                                      & may_link])
            .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs`` (doc_id, text).

    Texts are compared as sets of ``words``-word shingles, lower-cased in A-Z; a
    shorter text is one shingle.  Two are linked from ``percent`` overlap of their
    union on.  ``component_id`` is the least doc_id reachable over links, and that
    document is ``kept``.  Null and empty texts are linked with nothing, nor are
    rows without an id: all of these are kept.  Rows that repeat an id are judged
    by their own text.
    """
    signed = materialize(signatures(docs, words), "signatures")
    some = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(some.groupBy("same").agg(F.min(F.struct("doc_id", "n_shingles", "bands", "bits", "parity")).alias("c"))
                          .select("same", F.col("c.doc_id").alias("id"), F.col("c.n_shingles").alias("n"), "c.bands",
                                  "c.bits", "c.parity"), "classes")
    members = classes.select("id", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = materialize(members.join(crowded, "band"), "band-members")
    nodes = classes.select("id", "n", "bits", "parity")
    groups, links = nodes.where("false").select("id", F.col("id").alias("component")), None
    for turn in range(PIVOT_TURNS + 1):
        members = materialize(_still_open(members.select("band", "id"), groups), "open-bands")
        pairs = _pivot_pairs(members, turn) if turn < PIVOT_TURNS else None
        near = materialize(_near_pairs(pairs, members, nodes, percent), "candidates")
        found = materialize(confirm(near, docs, words, percent), "links")
        if found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        groups = materialize(connected_components(links), "components")

    of_class = classes.select("same", "id").join(groups, "id", "left").select(
        "same", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "same").join(of_class, "same", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the least id.

    Rows that repeat an id are one document, of which one row stays; rows without
    an id all stay.
    """
    kept = group_near_duplicates(docs.where("doc_id is not null"), words, percent).where("kept").select("doc_id")
    own = docs.join(kept.distinct(), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return own.unionByName(docs.where("doc_id is null"))
