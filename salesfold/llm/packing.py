"""Packing documents into training sequences: best-fit decreasing over the whole corpus.

Best-fit decreasing only looks at lengths, and there are no more of them than
tokens in a sequence.  So the driver packs the histogram of lengths, a run of
equal documents at a time, and Spark looks up each document's place in that plan
by its length and its number among the documents of that length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from salesfold.sources.store import materialize

#: How the byte-level vocabulary splits a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` file, for the faster encoder.

    Such files write a byte as the character of that number if it is printable, else as
    the next one from 256 on.  Ids rise in the order of merging.  The file's added
    tokens, such as an end-of-text mark, are special tokens here.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Token ids of whole texts: by the faster encoder, or by ``tokenizers`` where its pattern needs too much memory.

    That happens with a million spaces or line breaks on end.  Both give the same ids.
    """

    def __init__(self, path: str):
        self.fast, self.path = load_encoding(path), path

    @cached_property
    def thorough(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def __call__(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.thorough.encode(text, add_special_tokens=False).ids


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """The pieces of every document: its token ids and an end mark (0), cut only above ``capacity``.

    ``task`` and ``nth`` number the pieces of a length: ``nth`` within the task that cut them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, seen = TextEncoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), 0], dtype="<u4")
                n = len(ids)
                starts = range((n % capacity or capacity) - capacity, n, capacity)
                for piece, at in enumerate(starts):
                    start, end = max(at, 0), at + capacity
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end]),
                                 task, seen[end - start]))
                    seen[end - start] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
                               ).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint")


class TightestFit:
    """A segment tree over remaining capacities that marks those with an open sequence."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def mark(self, capacity: int, is_open: bool) -> None:
        at = capacity + self.size
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def find(self, length: int) -> int | None:
        """The least capacity of an open sequence that holds ``length``."""
        at = length + self.size
        while not self.open[at]:
            while at & 1:
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.size


class Run(NamedTuple):
    """Documents of one length from number ``first`` on, ``each`` to a sequence, from ``sequence`` on."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


def best_fit(lengths: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing of ``lengths`` (length: number of documents) into sequences.

    Equal documents go on filling the tightest open sequence, so a run of
    sequences with one remaining capacity is filled in one step.
    """
    runs, tree, used = [], TightestFit(capacity), 0
    spare: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # capacity: (first sequence, how many)

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            spare[room].append((first, count))
            tree.mark(room, True)

    for length in sorted(lengths, reverse=True):
        done, n = 0, lengths[length]
        while done < n:
            room = tree.find(length)
            if room is None:
                room, first, count = capacity, used, -(-(n - done) // (capacity // length))
                used += count
            else:
                first, count = spare[room].popleft()
                if not spare[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(count, (n - done) // each)
            if full:
                runs.append(Run(length, done, first, each, capacity - room))
                leave(room - each * length, first, full)
                done += full * each
            if full < count:
                last = n - done
                if last:
                    runs.append(Run(length, done, first + full, each, capacity - room))
                    leave(room - last * length, first + full, 1)
                    done, full = n, full + 1
                leave(room, first + full, count - full)
    return runs


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """A row per piece of every document: what it holds and its place in a sequence.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty and packs its
    end mark alone.  Only documents above ``capacity`` tokens are cut, the first
    piece taking what is left over.  Returns ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.  Repeated rows are packed each.
    """
    pieces = materialize(cut_documents(docs, tokenizer, capacity), "pieces")
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    starts = tasks.select("length", "task", before.alias("before"))
    runs = best_fit({r[0]: r[1] for r in tasks.groupBy("length").agg(F.sum("n")).collect()}, capacity)
    table = np.array(runs, dtype=np.int64).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs = shared.value
        # Runs are in the order of falling length, then of the number within it.
        keys = ((capacity - runs[:, 0]) << 48) + runs[:, 1]
        wanted = ((capacity - length.to_numpy()) << 48) + number.to_numpy()
        _, first, sequence, each, offset = runs[np.searchsorted(keys, wanted, side="right") - 1].T
        at, nth = np.divmod(number.to_numpy() - first, each)
        return pd.DataFrame({"sequence_id": sequence + at, "offset": offset + nth * length.to_numpy()})

    return (pieces.join(starts, ["length", "task"])
            .withColumn("place", place("length", F.col("nth") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
