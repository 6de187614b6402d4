"""Whole results of corpus jobs against plain versions, on small made-up tables."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesfold.llm import jobs, sharding, url_filter

SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of a few sources with repeated lines and windows, odd blanks, and null or empty texts."""
    rng = random.Random(21)
    vocabulary = ["a", "bb", "#tag", "<b>", "x|y", "中文", "no\xa0break", "é\u2003e", "😀", "50%"]
    texts = [None, "", SPACE, "one", "a b a b a b", "same\nsame\n\n\nsame \nother\nother"]
    for _ in range(120):
        parts = rng.choices(vocabulary, k=rng.randint(1, 90))
        texts.append("".join(w + rng.choice(SPACE + "\n ") for w in parts))
    texts += [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(20)]
    rows = [(i, t, [None, "b", "a", "ü", "B"][min(4, i % 9)]) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    return path, rows


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_equal_plain_ones(spark, folder):
    path, rows = folder
    got = {r.doc_id: r for r in jobs.quality_verdicts(spark, path).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert any(r.kept for r in got.values())


def test_mix_equals_plain_targets(spark, folder):
    """The common word count per unit of weight is found by halving, which needs no redistribution."""
    path, rows = folder
    got = jobs.source_mix(spark, path).collect()
    sizes, sources = defaultdict(int), {i: s for i, _, s in rows}
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    low, high, wanted = 0.0, 1e9, 1.5 * sum(sizes.values())
    for _ in range(200):
        unit = (low + high) / 2
        if sum(min(2 * sizes[s], unit * weight[s]) for s in order) < wanted:
            low = unit
        else:
            high = unit
    taken = defaultdict(int)
    for r in got:
        s = sources[r.doc_id]
        assert r["size"] == len(words_of(rows[r.doc_id][1])) and r.source_size == sizes[s]
        assert r.target == pytest.approx(min(2 * sizes[s], high * weight[s])) and 0 <= r.taken <= 2 * r["size"]
        taken[s] += r.taken
    assert len(got) == len(rows) and all(abs(taken[r] - min(2 * sizes[r], high * weight[r])) <= 1 for r in order)
    assert sorted(got) == sorted(jobs.source_mix(spark, path).collect())


def test_shards_equal_buckets_split_one_at_a_time(spark):
    rng = random.Random(22)
    docs = spark.createDataFrame([(i, "x" * rng.choice([1, 50, 400, 3000])) for i in range(500)],
                                 "doc_id bigint, text string")
    hashed = docs.select("doc_id", F.length("text"), F.xxhash64("doc_id")).collect()
    pending, expected = [("", [(i, n, format(h % 2**64, "064b")) for i, n, h in hashed])], {}
    while pending:
        prefix, bucket = pending.pop()
        if sum(n for _, n, _ in bucket) <= 2000 or len(bucket) == 1:
            expected |= {i: prefix for i, _, _ in bucket}
            continue
        for bit in "01":
            pending.append((prefix + bit, [b for b in bucket if b[2].startswith(prefix + bit)]))
    assert {r.doc_id: r.shard for r in sharding.assign_shards(docs, limit=2000).collect()} == expected


def test_url_places_and_rules_equal_plain_ones(spark):
    rng = random.Random(23)
    hosts = ["net", "a.net", "xnet", "example.net", "W.Example.NET", "example.com", "myexample.com", "b.example.com",
             "x.org", "org", "ORG", "a.org.de", "", "ü.net"]
    tails = ["", "/", "/en", "/en/", "/en/x?y=/de/#z", "/de/1", "/fr/", "?/en/", "#/fr/", "/EN/", "/fr/a://b", "\n/fr/"]
    urls = [s + h + t for s in ("http://", "://", "", "HTTPS://u:") for h in hosts for t in tails] + [None, "://", ""]
    rng.shuffle(urls)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = url_filter.judge_urls(pages, jobs.URL_RULES, None, None).collect()
    assert len(got) == len(urls)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    for r in got:
        rest = (urls[r.page_id] or "").partition("://")[2]
        place = re.split(r"[?#]", rest)[0]
        host, slash, path = place.partition("/")
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fitting = [x for x in rules if ("." + host).endswith("." + x.partition("/")[0])
                   and (slash + path).startswith("/" + x.partition("/")[2])]
        rule = max(fitting, key=len, default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, slash + path, rule, rules.get(rule, "allow")), urls[r.page_id]
