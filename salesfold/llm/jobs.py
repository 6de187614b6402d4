"""Corpus jobs: each runs one operator over the tables in a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold.llm import (fingerprints, language, mixing, neardup, packing, repetition, sharding, token_files,
                           toxicity, url_filter, warc)
from salesfold.llm.tables import fold_of, read
from salesfold.sources.store import scratch_dir

#: Patterns in host names that mark gambling, adult, pharmacy, spam, advertising and tracking sites.  With
#: ``ORDINARY_HOST_WORDS`` they label the urls from which the url model learns.
UNWANTED_HOST_WORDS = [
    "bets", r"\bbet\b", "betting", "casino", "gambling", "jackpot", "poker", "roulette", r"\bslots\b",
    "adult", "camgirl", "escorts", "hentai", "porn", r"\bsex\b", "xxx",
    "cialis", "pharmacy", r"\bpills?\b", "viagra",
    r"\bclickbait\b", "payday", "spam", r"\bwarez\b",
    r"\bads?\b", "adserver", "adservice", "advertising", "banners", "popunder",
    "analytics", "doubleclick", "telemetry", r"\btrack(er|ers|ing)?\b"]

#: Patterns in host names that mark ordinary sites: what people, papers, schools and public bodies publish.
ORDINARY_HOST_WORDS = [
    rf"\b{word}\b" for word in (
        "academy", "archive", "blog", "books", "church", "city", "college", "docs", "edu", "forum", "gov", "health",
        "history", "hospital", "journal", "library", "magazine", "museum", "music", "news", "press", "radio",
        "recipes", "school", "science", "sports", "times", "travel", "university", "weather", "wiki")]

URL_RULES = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds out of five."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(True))
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted",
                                                       "evidence")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on every page's url; the model learns from urls whose host has an unwanted or an ordinary word."""
    pages = url_filter.with_place(read(spark, tables_dir, "pages").select("page_id", "url"))
    blocked = url_filter.label_hosts(UNWANTED_HOST_WORDS, ORDINARY_HOST_WORDS)
    suffixes = url_filter.suffix_statistics(pages, blocked)
    model = url_filter.train(pages.withColumn("blocked", blocked), suffixes)
    return url_filter.judge_urls(pages, URL_RULES, model, suffixes)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two folds out of three."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(True))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol and repetition measures of every document, and whether it is good enough to keep."""
    judged = repetition.judge_repetition(read(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"),
                         "covered_words", "longest_repeat")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none above 64 MiB of text."""
    return sharding.assign_shards(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens.

    The vocabulary file is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_path())


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half from the next one."""
    return fingerprints.compare_with_edits(read(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in the cluster's shared folder and read the archives back."""
    archives = warc.write_pages(read(spark, tables_dir, "pages"), scratch_dir(spark, "warc"))
    return warc.read_pages(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by shingles of four words."""
    return neardup.group_near_duplicates(read(spark, tables_dir, "documents"), words=4, percent=80)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes."""
    return mixing.mix_sources(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files in the cluster's shared folder and read them back.

    Ids are those of ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names, with 2 as the end mark.
    """
    files = token_files.write_documents(read(spark, tables_dir, "documents"),
                                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                        scratch_dir(spark, "token-ids"), end_id=2)
    return token_files.read_documents(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
