"""Periodic runs against brute force, on small made-up texts."""

import random

import numpy as np
import pytest

from salesfold.llm import runs


def plain_runs(words, least, times):
    """Every stretch with a smallest period that fits and that no neighbour extends, by trying all."""
    n, out = len(words), []
    for q in range(1, n // times + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            part = words[start:start + length]
            if length >= max(least, times * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                out.append((start, length, q))
            start = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(4)
    for _ in range(400):
        words = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):  # runs within runs
            period = rng.choices("ab", k=rng.randint(1, 7))
            at = rng.randint(0, len(words))
            words[at:at] = (period * 9)[:rng.randint(1, 60)]
        yield words


@pytest.mark.parametrize("least, times", [(6, 4), (1, 3), (9, 3)])
def test_runs_equal_brute_force(least, times):
    some = 0
    for words in texts():
        first = {}
        numbers = np.array([first.setdefault(w, i) for i, w in enumerate(words)], dtype=np.int64)
        want = plain_runs(words, least, times)
        assert runs.maximal_runs(numbers, least, times) == want
        some += len(want)
    assert some > 400


def test_runs_of_documents(spark):
    rows = [(i, " \n".join(w), "x") for i, w in enumerate(texts())]
    rows += [(900, None, None), (901, "", "x"), (902, " \t ", "x"), (None, "a b " * 9, "x"), (903, "ha " * 300_000, "x"),
             (904, "a\x85b c d", "x"), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").coalesce(2)
    got = runs.find_runs(docs).collect()
    assert len(got) == len(rows)
    texts_by_id = {i: t for i, t, _ in rows}
    for r in got:
        words = (texts_by_id[r.doc_id] or "").encode().split()
        found = [tuple(x) for x in r.runs]
        assert found == (plain_runs(words, 6, 4) if r.doc_id != 903 else [(0, 300_000, 1)])
        inside = {i for start, length, q in found for i in range(start + q, start + length)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in inside)


def test_an_empty_table_has_no_runs(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "none"))
    assert runs.find_runs(spark.read.parquet(str(tmp_path / "none"))).count() == 0
