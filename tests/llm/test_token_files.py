"""Files of token ids: exact round trips of the coding and of documents."""

import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesfold.llm import token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 119, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("bits", [0, 1, 3, 9, 16, 32, 59, 61, 64])
def test_ids_come_back(n, bits):
    rng = np.random.default_rng(n + bits)
    ids = rng.integers(0, 1 << bits, n, dtype=np.uint64, endpoint=False) if bits < 64 else rng.integers(
        0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
    ids[rng.random(n) < 0.3] = 0
    words, firsts, escapes = token_files.encode(ids)
    assert (token_files.decode(words, firsts, n, escapes) == ids).all()
    assert len(escapes) == (ids >= 1 << 60).sum() and len(firsts) == -(-n // 1024)
    if 0 < bits <= 16 and n >= 1024:
        assert len(words) <= n / 3  # four ids of 15 bits to a word, three of 20


def test_file_gives_back_each_document():
    rng = np.random.default_rng(1)
    docs = [(None, 3), (None, 0), (-4, 5000), (0, 1), (7, 0), (8, 3_000_000), (9, 2)]
    ids = [rng.integers(0, 50_000, n, dtype=np.uint32) for _, n in docs]
    ids[2] = ids[2].astype(np.uint64) << np.uint64(48)
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    for (doc_id, _), x in zip(docs, ids):
        writer.add(doc_id, x)
    writer.close()
    at = 0
    for (doc_id, n), x, (got_id, start, got) in zip(docs, ids, token_files.read_file(out), strict=True):
        assert (got_id, start, len(got)) == (doc_id, at, n) and (got == x).all()
        at += n
    with pytest.raises(ValueError):
        list(token_files.read_file(io.BytesIO(out.getvalue()[:-9])))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that try how a vocabulary parts words, and long and empty ones."""
    rng = random.Random(3)
    odd = ["it's they're''s I'll'd", "<|endoftext|> a <|endoftext|>b", "é, É. ́ x", "a\x1cb\x85c d　e",
           "Ⅷ,½. ²; 3,5", "", None, " \n" * 9, "\n" * 1_200_000 + "x", "ΑΣ, ΑΣ", "中文,字。a", "#", "_a_!b", "\x00 nul", "x" * 5000]
    letters = "abcdeé'’.,!-_ \n\t<|>0123ßΣ́"
    return odd + ["".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(400)] + ["long text, " * 200_000]


def test_documents_round_trip(spark, texts, tmp_path):
    rows = [(i * 3 - 30, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "y"), (-30, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(5)
    files = token_files.write_documents(docs, VOCABULARY, str(tmp_path / "ids"), end_id=2, file_ids=5000)
    got = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    at = 0
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert files.count() > 5 and files.agg(F.sum("n_docs")).first()[0] == len(rows)
    for (doc_id, text, _), r in zip(want, got, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start) == (doc_id, at) and np.frombuffer(r.ids, dtype="<u4").tolist() == ids
        at += len(ids)


def test_an_empty_table_gives_no_files(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "none"))
    files = token_files.write_documents(spark.read.parquet(str(tmp_path / "none")), VOCABULARY, str(tmp_path / "ids"), 2)
    assert token_files.read_documents(files).count() == 0
