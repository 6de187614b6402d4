"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold.llm import language, mixing, neardup, packing, toxicity
from salesfold.llm.jobs import tokenizer_path
from salesfold.llm.tables import read
from salesfold.sources.store import scratch_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with a probability of a half or more."""
    predict = language.predictor(docs, language.train(docs))
    return docs.where(predict("text")["score"] >= 0.5)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by the labels of those still here."""
    score = toxicity.scorer(docs, toxicity.train(docs, read(spark, sf_dir, "labels")))
    return docs.where(score("text")["score"] < 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, by shingles of five words and 80% overlap."""
    return neardup.keep_one_of_each(docs, words=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or drawn so that sources meet their target weights."""
    return mixing.repeat_documents(mixing.mix_sources(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; each result is written before the next reads it."""
    folder, docs = scratch_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for n, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{n}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
