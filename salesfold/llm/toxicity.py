"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

The examples' vectors lie in an inverted index whose postings are grouped into
blocks with their largest weights.  A search visits blocks by the best cosine
they could hold and stops where none can beat the nearest found: the result is
exact.  Neighbours vote by distance, and the votes are calibrated on the examples.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.llm.tables import sample_per_class
from salesfold.sources.store import materialize

LETTERS = re.compile(r"[^\W\d_]+")
BLOCK = 64
STEM = 5


def term_counts(text: str | None) -> Counter:
    """Counts of a text's lower-case words and, marked ``*``, the beginnings of longer ones.

    Beginnings let inflected forms of a word meet.
    """
    counts = Counter(LETTERS.findall((text or "").lower()))
    stems: Counter = Counter()
    for word, n in counts.items():
        if len(word) > STEM:
            stems[word[:STEM] + "*"] += n
    counts.update(stems)
    return counts


@dataclass
class ToxicityModel:
    """Labelled examples behind a block-max index, and the calibration of their votes."""

    idf: dict[str, tuple[int, float]]
    ids: np.ndarray
    toxic: np.ndarray
    starts: np.ndarray  # of the postings of each (term, block)
    examples: np.ndarray
    weights: np.ndarray
    peaks: list[tuple[np.ndarray, np.ndarray]]  # of each term: its blocks and their largest weights
    rest: float  # share of toxic texts among examples without a known term
    votes: np.ndarray
    rates: np.ndarray
    k: int

    def vector(self, counts: Counter) -> tuple[list[int], np.ndarray]:
        found = [(*self.idf[t], counts[t]) for t in counts.keys() & self.idf.keys()]
        found.sort()
        w = np.array([(1 + math.log(n)) * idf for _, idf, n in found])
        return [t for t, _, _ in found], w / (np.linalg.norm(w) or 1)

    def nearest(self, terms: list[int], weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the largest cosine, and the cosines; ties go to the first example."""
        blocks = -(-len(self.ids) // BLOCK)
        bound = np.zeros(blocks)
        for t, w in zip(terms, weights):
            at, peak = self.peaks[t]
            bound[at] += w * peak
        best, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        order, at, step = np.argsort(-bound, kind="stable"), 0, 8
        while at < blocks and bound[order[at]] > 0 and (len(best) < k or bound[order[at]] >= cosines[-1] - 1e-9):
            part, at, step = order[at:at + step], at + step, 4 * step
            cells = (np.asarray(terms)[:, None] * blocks + part).ravel()
            first = self.starts[cells]
            sizes = self.starts[cells + 1] - first
            postings = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            hits, which = np.unique(self.examples[postings], return_inverse=True)
            scores = np.bincount(which, np.repeat(np.repeat(weights, len(part)), sizes) * self.weights[postings])
            best, cosines = np.append(best, hits), np.append(cosines, scores)
            leading = np.lexsort((best, -cosines.round(9)))[:k]
            best, cosines = best[leading], cosines[leading]
        return best, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        weight = 1 / (1.05 - cosines)
        return float(weight @ self.toxic[found] / weight.sum())

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """The chance that ``text`` is toxic, and the ids of the examples that speak for it."""
        terms, weights = self.vector(term_counts(text))
        if not terms:
            return self.rest, []
        found, cosines = self.nearest(terms, weights, self.k)
        if not len(found):
            return self.rest, []
        score = float(np.interp(self.vote(found, cosines), self.votes, self.rates))
        return score, self.ids[found].tolist()


def _telling_terms(sample: DataFrame, toxic: int, clean: int, least: float, most_terms: int) -> list[tuple[str, int]]:
    """Terms that speak for toxicity (chi-squared), with the number of examples that hold them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                held[label].update(term_counts(text).keys())
        terms = list(held[0].keys() | held[1].keys())
        for at in range(0, len(terms), 50_000):
            part = terms[at:at + 50_000]
            yield pd.DataFrame({"term": part, "bad": [held[1][t] for t in part], "good": [held[0][t] for t in part]})

    odds = f"bad * ({clean} - good) - good * ({toxic} - bad)"
    n = toxic + clean
    chi = f"double({n}) * pow({odds}, 2) / (double({toxic}) * {clean} * (bad + good) * ({n} - bad - good))"
    rows = (sample.mapInPandas(count, "term string, bad double, good double").groupBy("term")
            .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
            .where(f"bad + good >= 3 and bad + good < {n} and bad * {clean} > good * {toxic}").withColumn("chi", F.expr(chi)).where(f"chi >= {least}")
            .orderBy(F.desc("chi"), "term").limit(most_terms))
    return [(r.term, int(r.bad + r.good)) for r in rows.collect()]


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising toxic shares along the votes (isotonic regression), each smoothed by one text of either kind."""
    pools: list[list[float]] = []  # vote, toxic, texts
    for v, y in sorted(zip(votes, labels)):
        pools.append([v, y, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            v2, y2, n2 = pools.pop()
            v1, y1, n1 = pools[-1]
            pools[-1] = [(v1 * n1 + v2 * n2) / (n1 + n2), y1 + y2, n1 + n2]
    at = np.array([p[0] for p in pools])
    return at, np.maximum.accumulate([(p[1] + 1) / (p[2] + 2) for p in pools])


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 30000, k: int = 15, least_chi: float = 30.0,
          most_terms: int = 4096) -> ToxicityModel:
    """Index the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) marks.

    About ``max_examples`` are kept, drawn by a hash of their ids; a document
    labelled more than once is toxic if any label says so.
    Null ids and labels teach nothing.  Terms are the ``most_terms`` that
    speak most for toxicity, above a chi-squared of ``least_chi``.  Few examples
    cannot reach that, nor do they hold as many terms that stand out by chance:
    for them the bar is four times the logarithm of their number.
    """
    marks = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max(F.col("toxic").cast("int")).alias("toxic"), F.lit(True).alias("any")))
    drawn = F.broadcast(sample_per_class(marks, "any", ["doc_id"], max_examples).drop("any"))
    sample = materialize(docs.select("doc_id", "text").join(drawn, "doc_id"), "toxicity-examples")
    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    n = sum(sizes.values())
    least = min(least_chi, 4 * math.log(n)) if n else least_chi
    terms = _telling_terms(sample, sizes.get(1, 0), sizes.get(0, 0), least, most_terms) if len(sizes) > 1 else []
    idf = {t: (i, math.log((n + 1) / held) + 1) for i, (t, held) in enumerate(terms)}

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [term_counts(t) for t in batch["text"]]
            known = [sorted(c.keys() & idf.keys()) for c in counts]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": known,
                                "counts": [[c[t] for t in ts] for c, ts in zip(counts, known)]})

    rows = sample.mapInPandas(keep, "doc_id bigint, toxic int, terms array<string>, counts array<int>").collect()
    return index(idf, [(r.doc_id, r.toxic, Counter(dict(zip(r.terms, r.counts)))) for r in rows], k)


def index(idf: dict[str, tuple[int, float]], rows: list[tuple[int, int, Counter]], k: int) -> ToxicityModel:
    """Build the block-max index over examples (id, toxic, counts of known terms) and calibrate their votes."""
    empty = [toxic for _, toxic, counts in rows if not counts]
    # Examples with the same leading terms share blocks, so that bounds are tight.
    rows = sorted((r for r in rows if r[2]), key=lambda r: (sorted(idf[t][0] for t in r[2]), r[0]))
    model = ToxicityModel(idf, np.array([r[0] for r in rows], dtype=np.int64), np.array([r[1] for r in rows], dtype=float),
                          np.zeros(0), np.zeros(0), np.zeros(0), [], (sum(empty) + 0.1) / (len(empty) + 1),
                          np.array([0.0, 1.0]), np.array([0.0, 1.0]), k)
    vectors = [model.vector(r[2]) for r in rows]
    term = np.array([t for ts, _ in vectors for t in ts], dtype=np.int64)
    example = np.repeat(np.arange(len(rows)), [len(ts) for ts, _ in vectors])
    weight = np.concatenate([w for _, w in vectors]) if rows else np.zeros(0)
    blocks = -(-len(rows) // BLOCK)
    cell = term * blocks + example // BLOCK
    order = np.argsort(cell, kind="stable")
    model.examples, model.weights = example[order], weight[order]
    model.starts = np.searchsorted(cell[order], np.arange(len(idf) * blocks + 1))
    peak = np.zeros(len(idf) * blocks)
    np.maximum.at(peak, cell, weight)
    for row in peak.reshape(len(idf), blocks) if blocks else []:
        at = np.flatnonzero(row)
        model.peaks.append((at, row[at]))
    votes = []
    for i, (terms, weights) in enumerate(vectors):
        found, cosines = model.nearest(terms, weights, k + 1)
        others = found != i
        votes.append(model.vote(found[others], cosines[others]) if others.any() else model.rest)
    if votes:
        model.votes, model.rates = _calibrate(np.array(votes), model.toxic)
    return model


def scorer(docs: DataFrame, model: ToxicityModel):
    """A column function from text to ``struct<score, evidence>``; the bounded model is broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<bigint>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.score(t) for t in texts], columns=["score", "evidence"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` and ``evidence`` of every row of ``docs`` (doc_id, text).

    ``evidence`` lists the nearest labelled examples.  A text without a known
    term, a null or empty one included, gets the toxic share of such examples.
    """
    return (docs.select("doc_id", scorer(docs, model)(F.col("text")).alias("v"))
            .select("doc_id", "v.score", (F.col("v.score") >= 0.5).cast("int").alias("predicted"), "v.evidence"))
