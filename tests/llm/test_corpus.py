"""Corpus operators against brute force, exact round trips and held-out texts, on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesfold.llm import (fingerprints, jobs, language, mixing, neardup, packing, repetition, sharding,
                           toxicity, url_filter, warc)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, repeated lines, a very long one, empty ones."""
    rng = random.Random(5)
    out = [words(rng, rng.randint(1, 120)) for _ in range(40)]
    for base in out[:12]:
        parts = base.split()
        for _ in range(3):
            copy = list(parts)
            copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    return out + [out[3], out[3], "", None, " \n\t", "one\nline\none\nline\n\none", words(rng, 60_000), "ß中  x " * 9]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a repeated row, a row without an id, null fields and columns named like results."""
    rows = [(i, t, None if i % 7 == 0 else "ab"[i % 2], None if i % 5 == 0 else f"s{i % 3}", None, "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4], (None, "without an id", "a", "s0", 3, None, None)], DOCS)


def linked_groups(texts, k, percent=80):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(docs, texts):
    rows = neardup.group_near_duplicates(docs, words=4).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == linked_groups(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_of_each_group_stays(docs, texts):
    kept = [r.doc_id for r in neardup.keep_one_of_each(docs, words=5).collect()]
    assert sorted(kept, key=str) == sorted({g for _, g in linked_groups(texts, 5).values()} | {None}, key=str)


def test_crowded_bands_are_compared_in_cells(spark):
    sizes = [1, 1, 2, *range(3, 40), *[100] * 12, 124, 125, 126, 156, 157]
    nodes = spark.createDataFrame([(i, n, [0] * 5, [0] * 16) for i, n in enumerate(sizes)],
                                  "id bigint, n bigint, bits array<bigint>, parity array<bigint>")
    members = spark.createDataFrame([(b, i, i // 2, len(sizes)) for b in (1, 2) for i in range(len(sizes))],
                                    "band bigint, id bigint, component bigint, crowd bigint")
    close = {(i, j) for i, a in enumerate(sizes) for j, b in enumerate(sizes[:i])
             if i // 2 != j // 2 and 100 * min(a, b) >= 80 * max(a, b)}
    for per_cell in (5, 1000):
        pairs = [tuple(r) for r in neardup._near_pairs(None, members, nodes, 80, per_cell).collect()]
        assert set(pairs) == close and len(pairs) == len(close)


def test_parities_differ_no_more_than_the_sets():
    random = np.random.default_rng(5)
    for size, changed in [(1, 0), (20, 3), (500, 60), (5000, 1500)]:
        one = np.unique(random.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.unique(np.append(one[changed:], random.integers(0, 1 << 63, changed, dtype=np.uint64)))
        apart = np.bitwise_count((neardup.parities(one) ^ neardup.parities(other)).view(np.uint64)).sum()
        assert apart <= len(np.setxor1d(one, other))
        assert (apart > 0) == (changed > 0)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = neardup.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_repeat_lengths_equal_brute_force():
    rng = random.Random(1)
    for _ in range(30):
        tokens = [rng.randrange(3) for _ in range(rng.randint(1, 40))]
        n = len(tokens)

        def common(i, j):
            k = 0
            while max(i, j) + k < n and tokens[i + k] == tokens[j + k]:
                k += 1
            return k

        want = [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]
        first = {}
        numbers = np.array([first.setdefault(t, i) for i, t in enumerate(tokens)])
        assert repetition.repeat_lengths(numbers).tolist() == want


def test_repetition_verdicts(spark):
    rng = random.Random(2)
    clean, passage = words(rng, 300), words(rng, 20)
    rows = [(1, clean), (2, f"{clean} {passage} {passage} " + passage * 9), (3, None), (4, clean + " " + clean)]
    got = {r.doc_id: r for r in repetition.judge_repetition(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[i].repetitive for i in (1, 2, 3, 4)] == [False, True, False, True]
    assert (got[4].covered_words, got[4].longest_repeat) == (600, 300) and got[3].n_words == 0


def test_packing_is_whole_and_tight(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert sum(r.length for r in by_doc[i]) == n * (2 if i == 4 else 1)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    runs = packing.best_fit(Counter(r.length for r in rows), 64)
    assert max(r.sequence + 1 for r in runs) <= len(by_sequence)


def test_packed_ids_equal_tokenizers_for_added_tokens(spark):
    """Texts that hold the vocabulary's end-of-text mark, made up for the test."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    mark = "<|endoftext|>"
    texts = [f"a {mark} b", mark, f"{mark}{mark}\n", f"one  {mark}  two\n\n{mark}it's", "<|endoftext", f"é{mark}中 <|other|>"]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 0], dtype="<u4")
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(ids))
    assert len(rows) == len(texts)


def plain_best_fit(lengths, capacity):
    """Best-fit decreasing, a document at a time."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting)[1]] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


def test_best_fit_by_length_equals_one_document_at_a_time():
    rng = random.Random(3)
    for _ in range(50):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 80))]
        used = Counter()
        counts = Counter(lengths)
        for r in packing.best_fit(counts, 30):
            same = [x.first for x in packing.best_fit(counts, 30) if x.length == r.length and x.first > r.first]
            for k in range(min(same, default=counts[r.length]) - r.first):
                used[r.sequence + k // r.each] += r.length
        assert sorted(30 - n for n in used.values()) == plain_best_fit(lengths, 30)


def test_shards_fit_their_limit(spark):
    rows = spark.range(900).select(F.when(F.col("id") < 300, 7).otherwise(F.col("id")).alias("doc_id"),
                                   F.repeat(F.lit("x"), 100).alias("text"))  # a third of the rows share an id
    rows = rows.unionByName(spark.createDataFrame([(1, "y" * 5000), (2, None)], "doc_id bigint, text string"))
    got = sharding.assign_shards(rows, limit=2000)
    shards = got.groupBy("shard", "shard_bytes").agg(F.sum("n_bytes").alias("n"), F.count("*").alias("rows")).collect()
    assert got.count() == 902 and all(r.n == r.shard_bytes for r in shards)
    assert all(r.n <= 2000 or r.rows == 1 for r in shards)
    names = sorted(r.shard for r in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_fingerprints_estimate_weighted_jaccard(spark):
    rng = random.Random(4)
    vocabulary = words(rng, 60).split()
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(60)]
    texts[1] = texts[0]
    rows = sorted(fingerprints.compare_with_edits(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)).collect())
    errors = []
    for i, r in enumerate(rows):
        following, half = texts[(i + 1) % len(texts)], len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + following[:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, r.near_edited), (following, r.near_next)):
            a, b = Counter(texts[i].split()), Counter(other.split())
            errors.append(near - sum((a & b).values()) / sum((a | b).values()))
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.08


def test_a_value_finds_its_place_among_cuts(spark):
    rng = random.Random(13)
    for n in (1, 2, 5, 16, 77):
        cuts = sorted(rng.sample(range(200), n))
        rows = spark.range(-2, 203).select("id", fingerprints._place(cuts, F.col("id")).alias("place")).collect()
        assert all(r.place == sum(c <= r.id for c in cuts) for r in rows)


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(i, f"http://a.test/{i}", "<p>" + str(i % 50) * 300) for i in range(400)]
    rows += [(None, None, None), (900, "x y\r\n", ""), (901, None, "café\r\n\r\n" * 4)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archives = warc.write_pages(pages, str(tmp_path / "archives"))
    first = {}
    for i, _, html in sorted(rows[:-3]) + [rows[-2], rows[-1], rows[-3]]:
        first.setdefault(html or "", i)
    got = warc.read_pages(archives).collect()
    assert len(got) == len(rows)
    html = {i: h or "" for i, _, h in rows}
    for r in got:
        assert (r.record_type == "response") == (first[html[r.page_id]] == r.page_id)
        assert r.refers_to == (None if r.record_type == "response" else first[html[r.page_id]])
        assert r.payload_bytes == len(html[r.page_id].encode()) and r.payload_digest == warc.digest(html[r.page_id].encode())
        assert r.payload == (html[r.page_id] if r.record_type == "response" else None)


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    total = sum(r["size"] for r in rows)
    for group in by_source.values():
        size = sum(r["size"] for r in group)
        assert group[0].source_size == size and group[0].target <= 2 * size + 1e-6
        assert abs(sum(r.taken for r in group) - group[0].target) <= 2
        assert all(r.taken <= 2 * r["size"] for r in group)
    assert abs(sum(g[0].target for g in by_source.values()) - min(1.5, 2) * total) < 1
    repeated = mixing.repeat_documents(mixing.mix_sources(docs), docs.columns)
    assert repeated.columns == docs.columns
    times = Counter()
    for r in rows:
        times[r.text] += int(r.taken / r["size"] + 0.5) if r["size"] else 0
    assert Counter(r.text for r in repeated.collect()) == +times  # whole texts, to the nearest number of copies


def test_water_filling_shares_the_excess():
    assert mixing.water_fill([10, 100, 100], [5, 2, 1], 150, 2) == pytest.approx([20, 260 / 3, 130 / 3])
    assert mixing.water_fill([1, 0], [1, 1], 50, 2) == [2, 0]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    letters = {"a": "abcdeo", "b": "xyzwvo", "c": "αβγδεζ"}
    rows = [(i, words(rng, 30, letters[k]), k) for i, k in enumerate("abc" * 40)]
    train = spark.createDataFrame(rows[:60], "doc_id bigint, text string, lang string")
    model = language.train(train)
    test = spark.createDataFrame(rows[60:] + [(200, None, "und"), (201, "12 !", "und")], train.schema)
    got = {r.doc_id: r.lang_pred for r in language.identify(test, model).collect()}
    assert got == {i: k for i, _, k in rows[60:]} | {200: "und", 201: "und"}


@pytest.mark.parametrize("rows", [[], [(1, "ab", "x"), (2, None, "y")]])
def test_few_texts_teach_few_languages(spark, tmp_path, rows):
    """Read from files, so that tasks that learn nothing do run."""
    schema = "doc_id bigint, text string, lang string"
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(str(tmp_path / "texts"))
    texts = spark.read.parquet(str(tmp_path / "texts"))
    got = language.identify(texts, language.train(texts)).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in got) == [(i, "x" if t else "und") for i, t, _ in rows]


def test_long_blanks_are_packed(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + "\n" * 1_200_000 + "b"
    rows = packing.pack_documents(spark.createDataFrame([(1, text), (2, "a b")], "doc_id bigint, text string"), path).collect()
    n = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    assert sum(r.length for r in rows if r.doc_id == 1) == n + 1


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up texts, a fifth of them with one of a few made-up insults."""
    rng = random.Random(7)
    rows = []
    for i in range(500):
        bad = i % 5 == 0
        text = words(rng, 40).split() + rng.choices(["grumbler", "nitwit", "oafish"], k=2) * bad
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(bad)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_toxicity_of_held_out_texts(insults):
    model = toxicity.train(insults, insults.where("doc_id < 400").select("doc_id", "toxic"))
    got = toxicity.score_toxicity(insults, model).join(insults.select("doc_id", "toxic"), "doc_id").where("doc_id >= 400")
    assert got.where("predicted <> toxic").count() <= 3  # of 100
    assert all(r.evidence for r in got.where("toxic = 1").collect())


def test_few_labels_teach_toxicity(spark):
    """Seventy labels, ten of them toxic, are enough to find held-out texts with the same made-up insults."""
    rng = random.Random(12)
    insults = ["grumbler", "nitwit", "oafish", "dullard", "bumpkin"]
    rows = []
    for i in range(210):
        bad = i % 7 == 0
        text = words(rng, 40).split() + [insults[i // 7 % 5], insults[(i // 7 + 1) % 5]] * bad
        rows.append((i, " ".join(text), int(bad)))
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(texts, texts.where("doc_id < 70").select("doc_id", "toxic"))
    assert set(insults) <= model.idf.keys()
    got = toxicity.score_toxicity(texts, model).join(texts.select("doc_id", "toxic"), "doc_id").where("doc_id >= 70")
    assert got.where("predicted <> toxic").count() <= 7  # of 140


def test_nearest_examples_are_exact():
    rng = random.Random(8)
    terms = [f"t{i}" for i in range(30)]
    idf = {t: (i, 1 + i / 10) for i, t in enumerate(terms)}
    rows = [(i, i % 2, Counter(rng.choices(terms, k=rng.randint(1, 8)))) for i in range(700)]
    model = toxicity.index(idf, rows, 9)
    dense = np.zeros((len(rows), 30))
    by_id = {i: c for i, _, c in rows}
    for at, i in enumerate(model.ids):
        known, weights = model.vector(by_id[i])
        dense[at, known] = weights
    for _ in range(40):
        known, weights = model.vector(Counter(rng.choices(terms, k=5)))
        found, cosines = model.nearest(known, weights, 9)
        every = dense[:, known] @ weights
        assert np.allclose(cosines, np.sort(every)[::-1][:9]) and np.allclose(every[found], cosines)


def test_url_rules_and_trees(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "a.net", "/en/")]
    rng = random.Random(9)
    urls = [(i, f"http://{words(rng, 1)}.test/{i}", 0) for i in range(150)]
    urls += [(i, f"http://win-{i}-free-{i}.test/{i}", 1) for i in range(150, 300)]
    table = url_filter.with_place(spark.createDataFrame(urls, "page_id bigint, url string, blocked int"))
    suffixes = url_filter.suffix_statistics(table, F.col("blocked"))
    model = url_filter.train(table.where("page_id % 3 > 0"), suffixes)
    odd = [(1000, "HTTP://B.A.NET/en/x?y#z"), (1001, "http://xa.net/en/"), (1002, "http://a.net?q"), (1003, None), (1004, "a.net/")]
    pages = table.select("page_id", "url").union(spark.createDataFrame(odd, "page_id bigint, url string"))
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules, model, suffixes).collect()}
    assert all(got[i].verdict == ("block" if bad else "allow") for i, _, bad in urls if i % 3 == 0)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(1000, 1005)] == [
        ("b.a.net", "/en/x", "a.net/en/"), ("xa.net", "/en/", "net/"), ("a.net", "", None), ("", "", None), ("", "", None)]


def test_unwanted_hosts_outside_the_list_are_found(spark, tmp_path, monkeypatch):
    """Sites whose words are held out of training are blocked for their likeness to listed ones."""
    rng = random.Random(10)
    unwanted = ["best-casino-win", "free-poker-chips", "casino-jackpots", "poker-club-online", "big-casino-club",
                "casino-royal-win", "live-poker-room", "cheap-pills-now", "great-spam-farm"]  # made up for the test
    plain = ["blog." + words(rng, 1) for _ in range(20)] + [words(rng, 1) for _ in range(20)]
    hosts = {h: "block" for h in unwanted} | {h: "allow" for h in plain}
    urls = [(i, f"http://{h}.example.com/{i}") for i, h in enumerate(list(hosts) * 10)]
    spark.createDataFrame(urls, "page_id bigint, url string").write.parquet(str(tmp_path / "pages.parquet"))
    monkeypatch.setattr(jobs, "URL_RULES", [url_filter.Rule("block", "net", "/")])
    monkeypatch.setattr(jobs, "UNWANTED_HOST_WORDS", ["casino", "poker"])
    got = jobs.url_verdicts(spark, str(tmp_path)).select("host", "verdict").distinct().collect()
    assert {r.host.removesuffix(".example.com"): r.verdict for r in got} == hosts


@pytest.mark.parametrize("kept", ["true", "false"])
def test_odd_rows_and_empty_tables(spark, docs, tmp_path, kept):
    """Every operator gives a row for each odd row, and none for an empty table."""
    some = docs.where(kept)
    n = some.count()
    labels = some.select("doc_id", F.lit(1).alias("toxic"))
    assert toxicity.score_toxicity(some, toxicity.train(some, labels)).where("score between 0 and 1").count() == n
    assert language.identify(some, language.train(some)).where("score between 0 and 1").count() == n
    assert repetition.judge_repetition(some).where("repetitive is not null").count() == n
    assert sharding.assign_shards(some).count() == n
    assert fingerprints.compare_with_edits(some).where("near_edited between 0 and 1 and near_next between 0 and 1").count() == n
    assert neardup.group_near_duplicates(some).count() == n
    assert mixing.mix_sources(some).where("taken is not null").count() == n
    pages = some.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"))
    assert warc.read_pages(warc.write_pages(pages, str(tmp_path / "w"))).count() == n
