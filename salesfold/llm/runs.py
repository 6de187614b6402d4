"""Periodic runs: stretches of a text that repeat one passage over and over.

A run is a stretch of words with smallest period q, at least ``times`` q and ``least`` words long, that
no neighbouring word extends.  Its start and the word q later begin the same longest passage, and the
words before them differ: a maximal pair.  Such pairs are found bottom-up in the tree of
longest-common-prefix intervals.  Each interval lists where its passage occurs, with the class of the word
to the left.  Where two lists meet, their passages part on the right, so neighbours of different classes
are a maximal pair; one close enough for its length is a run as it stands.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.llm.repetition import suffix_order

CHUNK = 400_000


def maximal_runs(words: np.ndarray, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start, then period.

    ``words`` numbers the words from 0 up to its length at most; ``times`` is 3 or more, so that a run's
    passage never occurs between its start and the next period, and neighbours in a list are enough.
    """
    if times < 3:
        raise ValueError("a run repeats its period three times at least")
    suffixes, common = suffix_order(words)
    # A run of period q is a pair with at least this many words in common.
    shortest = [max(least - q, (times - 1) * q, 1) for q in range(1, least + 1)]
    floor = min(shortest)
    deep = np.flatnonzero(common >= floor)
    if not len(deep):
        return []
    left = np.append(-1, words[:-1]).tolist()
    found: dict[tuple[int, int], int] = {}

    def meet(one: list[int], other: list[int], length: int) -> list[int]:
        """Join two lists of occurrences that share ``length`` words; report neighbours that are runs."""
        if len(one) < len(other):
            one, other = other, one
        reach = length // (times - 1)
        for x in other:
            at = bisect_left(one, x)
            for y in one[max(0, at - 1):at + 1]:
                first, q = (x, y - x) if x < y else (y, x - y)
                if q <= reach and length + q >= least and left[x] != left[y]:
                    stretch = (first, length + q)
                    found[stretch] = min(q, found.get(stretch, q))
        if 8 * len(other) < len(one):
            for x in other:
                insort(one, x)
            return one
        return sorted(one + other)

    # Neighbours in the suffix order with fewer common words bound the subtrees.
    breaks = np.flatnonzero(np.diff(deep) > 1) + 1
    for part in np.split(deep, breaks):
        stack: list[tuple[int, list[int]]] = []  # open intervals, the deepest last
        positions = suffixes[part[0]:part[-1] + 2].tolist()
        waiting = [positions[0]]
        for length, position in zip(common[part].tolist(), positions[1:]):
            while stack and stack[-1][0] > length:
                deeper, held = stack.pop()
                waiting = meet(held, waiting, deeper)
            if stack and stack[-1][0] == length:
                waiting = meet(stack.pop()[1], waiting, length)
            stack.append((length, waiting))
            waiting = [position]
        while stack:
            deeper, held = stack.pop()
            waiting = meet(held, waiting, deeper)
    return sorted((start, length, q) for (start, length), q in found.items())


def _runs_of_chunk(texts: list[list[bytes]], least: int, times: int) -> list[list[tuple[int, int, int]]]:
    """Runs of each text; one suffix order serves all, as no two texts share a word's number."""
    numbers, bases, base = [], [], 0
    for words in texts:
        numbers.extend(map({}.setdefault, words, range(base, base + len(words))))
        bases.append(base)
        base += len(words)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if base:
        runs = maximal_runs(np.array(numbers, dtype=np.int64), least, times)
        owners = np.searchsorted(bases, [r[0] for r in runs], side="right") - 1
        for (start, length, q), i in zip(runs, owners):
            out[i].append((start - bases[i], length, q))
    return out


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that any run holds beyond its first period."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, q in runs:
        edges[start + q] += 1
        edges[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(edges[:-1]).tolist()) if not inside]


def find_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row of ``docs`` (doc_id, text).

    ``runs`` is an array of structs ``start, length, period``, counted in words from 0, by start, then period.
    ``collapsed`` is the text with each run reduced to its first period, words joined by one space; without
    runs too.  A null or empty text has no runs and collapses to an empty one.  Repeated rows are each judged.
    """

    @F.pandas_udf("runs array<struct<start:bigint, length:bigint, period:bigint>>, collapsed string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows, chunk, size = [], [], 0

        def close() -> None:
            for words, runs in zip(chunk, _runs_of_chunk(chunk, least, times)):
                kept = collapse(words, runs) if runs else words
                rows.append(([dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(kept).decode()))

        for text in texts:
            chunk.append((text or "").encode().split())  # bytes: only ASCII space splits
            size += len(chunk[-1])
            if size > CHUNK:
                close()
                chunk, size = [], 0
        close()
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.select("doc_id", judge("text").alias("r")).select("doc_id", "r.runs", "r.collapsed")
