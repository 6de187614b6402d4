"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfold.llm.tables import sample_per_class

BUCKETS = 1 << 15
ORDERS = 3
BATCH_GRAMS = 1 << 20
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` are log-probabilities, ``priors`` log shares."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for c in range(0x110000):
        ch = chr(c)
        if ch.isalpha():
            low = ch.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's 1- to 3-letter grams by hash bucket; None without a letter.

    Everything but letters counts as a word boundary, so digits, punctuation and
    markup say nothing about the language.
    """
    if not text:
        return None
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    if not codes.any():
        return None
    # A run of boundaries counts as one.
    codes = codes[(codes > 0) | (np.append(codes[1:], 0) > 0)]
    codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
    total = np.zeros(BUCKETS, dtype=np.int64)
    mixed = np.zeros(len(codes), dtype=np.uint32)
    for n in range(ORDERS):
        mixed = (mixed[:len(codes) - n] + codes[n:]) * np.uint32(2654435761) + np.uint32(n)
        total += np.bincount((mixed ^ (mixed >> np.uint32(13))) * np.uint32(2246822519) >> np.uint32(17),
                             minlength=BUCKETS)
    return total


def train(examples: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Learn from ``examples`` (text, lang), about ``per_language`` texts of each language.

    The bound keeps the fit's cost constant; sampled texts are counted whole.
    Rows with a null text or language teach nothing.
    """
    rows = examples.select("text", "lang").where("text is not null and lang is not null")
    sample = sample_per_class(rows, "lang", ["text"], per_language).repartition(8)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                grams = gram_counts(text)
                if grams is not None:
                    sums[lang] = sums[lang] + grams if lang in sums else grams
                    texts[lang] = texts.get(lang, 0) + 1
        if sums:
            yield pd.DataFrame({"lang": list(sums), "texts": [texts[k] for k in sums],
                                "grams": [v.tobytes() for v in sums.values()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(b, dtype=np.int64) for b in parts["grams"])
        return pd.DataFrame({"lang": parts["lang"][:1], "texts": [parts["texts"].sum()],
                             "grams": [total.tobytes()]})

    schema = "lang string, texts bigint, grams binary"
    learned = sorted(sample.mapInPandas(count, schema).groupBy("lang").applyInPandas(add, schema).collect())
    if not learned:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    grams = np.stack([np.frombuffer(r.grams, dtype=np.int64) for r in learned], axis=1) + 0.5
    texts = np.array([r.texts for r in learned], dtype=float)
    return LanguageModel([r.lang for r in learned], np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.log(texts / texts.sum()))


def classify(model: LanguageModel, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
    """Each text's most likely language and its posterior probability.

    The texts' counts form a sparse matrix, which is multiplied with the weights as soon as
    it holds ``BATCH_GRAMS`` entries.
    """
    held: list[tuple[np.ndarray, np.ndarray] | None] = []
    size = 0

    def score() -> Iterator[tuple[str, float]]:
        known = [x for x in held if x is not None]
        if known:
            seen, counts = (np.concatenate(part) for part in zip(*known))
            sizes = np.array([len(x[0]) for x in known])
            # Each letter is part of ORDERS grams, which are no independent evidence.
            logs = model.priors + np.add.reduceat(counts[:, None] * model.weights[seen], np.cumsum(sizes) - sizes) / ORDERS
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            best = iter(zip(odds.argmax(axis=1).tolist(), (odds.max(axis=1) / odds.sum(axis=1)).tolist()))
        for x in held:
            if x is None:
                yield UNKNOWN, 0.0
            else:
                language, share = next(best)
                yield model.languages[language], share

    for text in texts:
        grams = gram_counts(text) if model.languages else None
        if grams is None:
            held.append(None)
            continue
        seen = np.flatnonzero(grams)
        held.append((seen, grams[seen].astype(np.float64)))
        size += len(seen)
        if size > BATCH_GRAMS:
            yield from score()
            held, size = [], 0
    yield from score()


def predictor(docs: DataFrame, model: LanguageModel):
    """A column function from text to ``struct<lang_pred, score>``; the model is broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(classify(shared.value, texts), columns=["lang_pred", "score"])

    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` (doc_id, text).

    A null text or one without a letter gets ``und`` and 0.  Repeated rows are
    each judged; other columns are ignored.
    """
    verdict: Column = predictor(docs, model)(F.col("text"))
    return docs.select("doc_id", verdict.alias("v")).select("doc_id", "v.lang_pred", "v.score")
