"""Repetition rules for text quality, from the suffix array of a document's words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 400_000
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array: where each suffix starts, in sorted order, and how many words it shares with the next.

    ``words`` numbers the words from 0 up to its length at most.  The array
    is built by prefix doubling, sorting only suffixes that still tie; the kept
    ranks of each doubling then give the common prefixes of its neighbours.
    """
    n = len(words)
    counts = np.bincount(words, minlength=n)
    rank = np.append((np.cumsum(counts) - counts)[words], -1)
    levels, step = [rank], 1
    tied = np.flatnonzero(counts[words] > 1)
    while len(tied):
        key = rank[tied] * (n + 2) + rank[np.minimum(tied + step, n)] + 1
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        at, old = np.arange(len(tied)), rank[tied]
        group = np.append(True, old[1:] != old[:-1])
        part = np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[tied] = old + np.maximum.accumulate(at * part) - np.maximum.accumulate(at * group)
        levels.append(rank)
        tied = tied[~(part & np.append(part[1:], True))]
        step *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank[:n]] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    same = levels[0][a] == levels[0][b]
    a, b = a[same], b[same]
    shared = np.zeros(len(a), dtype=np.int64)
    for k in reversed(range(len(levels))):
        shared += (levels[k][np.minimum(a + shared, n)] == levels[k][np.minimum(b + shared, n)]) << k
    common = np.zeros(len(same), dtype=np.int64)
    common[same] = shared
    return suffixes, common


def repeat_lengths(words: np.ndarray) -> np.ndarray:
    """For each position, the longest run of words from there that also starts elsewhere.

    Neighbours in the suffix array bound the intervals of maximal repeats.
    """
    suffixes, common = suffix_order(words)
    longest = np.zeros(len(words), dtype=np.int64)
    longest[suffixes[:-1]] = common
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], common)
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeat of ``least`` words or more: the union of the repeats' spans."""
    starts = np.flatnonzero(longest >= least)
    edges = np.zeros(len(longest) + 1, dtype=np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + longest[starts], 1)
    return np.cumsum(edges[:-1]) > 0


def _measure_chunk(texts: list[str | None], span: int) -> np.ndarray:
    rows, numbers, sizes = [], [], []
    base = 0
    for text in texts:
        text = text or ""
        data = text.encode()
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip()]
        spaces = sum(map(text.count, " \t\n\v\f\r"))
        rows.append((len(words), len(text) - spaces, sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines))))
        # Each word's number is where its document first has it, so documents share none.
        numbers.extend(map({}.setdefault, words, range(base, base + len(words))))
        sizes.append(len(words))
        base += len(words)
    out = np.zeros((len(texts), len(MEASURES)), dtype=np.int64)
    out[:, :4] = rows
    if base:
        longest = repeat_lengths(np.array(numbers, dtype=np.int64))
        doc = np.repeat(np.arange(len(texts)), sizes)
        out[:, 4] = np.bincount(doc, _covered(longest, 3), len(texts))
        out[:, 5] = np.bincount(doc, _covered(longest, span), len(texts))
        np.maximum.at(out[:, 6], doc, longest)
    return out


def measure(texts: pd.Series, span: int) -> pd.DataFrame:
    """The measures of each text; many short texts share one suffix array."""
    parts, chunk, size = [], [], 0
    for text in texts:
        chunk.append(text)
        size += len(text or "") // 5
        if size > CHUNK:
            parts.append(_measure_chunk(chunk, span))
            chunk, size = [], 0
    parts.append(_measure_chunk(chunk, span))
    return pd.DataFrame(np.concatenate(parts), columns=MEASURES)


def judge_repetition(docs: DataFrame, span: int = 10, max_covered: float = 0.3, max_repeat: int = 200) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text); a null text has no words.

    ``covered_words`` counts the words in the union of all maximal repeats of at
    least ``span`` words, first occurrences included.  A text is ``repetitive`` if
    they are more than ``max_covered`` of its words or its ``longest_repeat``
    exceeds ``max_repeat`` words.  Repeated rows are each judged.
    """
    schema = ", ".join(f"{m} bigint" for m in MEASURES)

    @F.pandas_udf(schema)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return measure(texts, span)

    over = (F.col("covered_words") > max_covered * F.col("n_words")) | (F.col("longest_repeat") > max_repeat)
    return (docs.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*")
            .withColumn("repetitive", over))
