"""Order files, repeated keys and exact digits, other date formats, and the history of orders."""

import datetime as dt
import json
import os
from decimal import Decimal

import feed_model
import golden
import pytest
from golden import line, order
from pyspark.sql import functions as F

from salesfold import jobs
from salesfold.operators.changes import ChangeFeed
from salesfold.operators.history import order_history, orders_as_of
from salesfold.plans import replay
from salesfold.sources import posts as raw_posts
from salesfold.sources.files import read_order_files, stream_order_files
from salesfold.sources.posts import element_texts, parse_order_posts
from salesfold.sources.store import read_posts, read_store
from salesfold.streaming import ingest


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def table(df, key):
    return {r[key]: {k: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for k, v in r.asDict().items()}
            for r in df.collect()}


def plain(rows):
    return {i: {k: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for k, v in r.items()} for i, r in rows.items()}


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The posts as files, pretty-printed where they are valid JSON."""
    folder = tmp_path_factory.mktemp("files")
    for r in read_posts(spark, sf001).withColumn("us", F.unix_micros("received_at")).dropDuplicates(["post_id"]).collect():
        body = r.body
        try:
            body = json.dumps(json.loads(body, parse_float=lambda x: float(x)), indent=2, ensure_ascii=False) if r.post_id % 2 else body
        except ValueError:
            pass
        (folder / f"{r.us}-{r.post_id}.json").write_text(body, encoding="utf-8")
    return str(folder)


def test_files_give_the_replayed_tables(spark, sf001, landed, tmp_path):
    want = jobs.replay_store(spark, sf001, str(tmp_path / "replay"))
    out = str(tmp_path / "files")
    assert rows(jobs.load_order_files(spark, sf001, landed, out)) == rows(want.orders)
    got = replay.read_committed(spark, out)
    for name, df in want.as_dict().items():
        assert rows(got.as_dict()[name]) == rows(df), name
    outcomes = spark.read.parquet(os.path.join(out, "post_outcomes.parquet"))
    rejected = rows(outcomes.where("not accepted").select("post_id", "reject_pos", "reason"))
    assert rejected == rows(jobs.validate_order_posts(spark, sf001)) != []


def test_each_file_is_opened_once(spark, sf0001, tmp_path, monkeypatch):
    feeds = []

    class Feed(ChangeFeed):
        def __init__(self, *args):
            super().__init__(*args)
            feeds.append(self)

    monkeypatch.setattr(jobs, "ChangeFeed", Feed)
    folder, out = tmp_path / "files", str(tmp_path / "out")
    folder.mkdir()
    bodies = {1: '[{"id": "cut sho', 2: "[]"}  # made up for the test: neither can be loaded
    for i, body in bodies.items():
        (folder / f"1700000000000000-{i}.json").write_text(body)
    jobs.load_order_files(spark, sf0001, str(folder), out)
    (feed,) = feeds
    assert not [f for f in feed.rejected_posts().inputFiles() if str(folder) in f]
    assert {r.post_id: r.body for r in spark.read.parquet(os.path.join(out, "quarantine.parquet")).collect()} == bodies


def test_a_stream_of_files_gives_the_replayed_tables(spark, sf001, landed, tmp_path):
    state, checkpoint = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    for _ in range(2):  # the second run finds no new file
        ingest.start_order_ingest(stream_order_files(spark, landed), sf001, state, checkpoint, available_now=True).awaitTermination()
    want = jobs.replay_store(spark, sf001, str(tmp_path / "replay"))
    got = ingest.current_store(spark, state, sf001)
    for name, df in want.as_dict().items():
        assert rows(got.as_dict()[name]) == rows(df), name


def test_one_file_of_any_name_is_a_post(spark, tmp_path):
    (tmp_path / "batch of today.json").write_text("[1,\n 2]")
    (r,) = read_order_files(spark, str(tmp_path / "batch of today.json")).collect()
    assert r.body == "[1,\n 2]" and r.post_id is not None and r.received_at is not None


def test_repeated_keys_and_exact_digits(spark):
    sent = order("o7", "c7", "Fir", "2024-03-30", 40.5, [line("s5", "Plum", 3, 13.5, 40.5, 6.75)])
    twice = json.dumps([sent]).replace('"total_sum": 40.5', '"total_sum": "n/a", "total_sum": 41.5')
    long = '[ {"n" : 12345678901234567890123456789012345678901, "d":0.10000000000000000000000000000000000000001 },"a]\\"", null ,[] ]'
    posts = spark.createDataFrame([(1, dt.datetime(2024, 4, 1), twice), (2, dt.datetime(2024, 4, 2), long),
                                   (3, dt.datetime(2024, 4, 3), "[]"), (4, dt.datetime(2024, 4, 3), '{"a": [1]}')],
                                  "post_id bigint, received_at timestamp, body string")
    store = golden.store(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")  # whatever the session says
    feed = ChangeFeed(posts, store.products)
    assert {r.post_id: r.accepted for r in feed.status.collect()} == {1: True, 2: False, 3: False, 4: False}
    assert feed.accepted_records.first().total_sum == Decimal("41.50")
    assert [r.record for r in parse_order_posts(posts).where("post_id = 2").orderBy("pos").collect()] == [
        '{"n" : 12345678901234567890123456789012345678901, "d":0.10000000000000000000000000000000000000001 }', '"a]\\""', "null", "[]"]
    assert element_texts(" [ ] ") == []


def test_parsed_records_equal_the_bodies(spark, odd):
    got = {(r.post_id, r.pos): json.loads(r.record, parse_float=Decimal)
           for r in jobs.parse_order_posts(spark, odd).collect()}
    want = {}
    for r in read_posts(spark, odd).collect():
        body = feed_model.parse_body(r.body)
        if isinstance(body, list):
            want |= {(r.post_id, i): x for i, x in enumerate(body)}
    assert got == want


def test_posts_are_dealt_out_by_the_length_of_their_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_posts, "CUT_BYTES", 1000, raising=False)
    body = F.concat(F.lit('["'), F.repeat(F.lit("a"), 996), F.lit('"]'))  # stored in far fewer bytes
    path = str(tmp_path / "posts.parquet")
    spark.range(50).select(F.col("id").alias("post_id"), F.lit(dt.datetime(2024, 4, 1)).alias("received_at"),
                           body.alias("body")).write.parquet(path)
    tasks = parse_order_posts(spark.read.parquet(path)).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 8 and sum(r[1] for r in tasks) == 50


def test_a_retry_reads_only_the_rejected_posts(spark, sf0001, tmp_path, monkeypatch):
    read = []

    class Feed(ChangeFeed):
        def __init__(self, posts, *args):
            read.append(posts.inputFiles())
            super().__init__(posts, *args)

    monkeypatch.setattr(jobs, "ChangeFeed", Feed)
    jobs.retry_rejected_posts(spark, sf0001, out_dir=str(tmp_path / "retry"))
    assert len(read) == 2 and read[1] and not set(read[0]) & set(read[1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retried_posts_equal_the_model(spark, data_root, folder, tmp_path, monkeypatch):
    d = f"{data_root}/{folder}"
    model = feed_model.Model(d).run()
    rejected, failed = set(model.rejected), {}

    def day(v):
        try:
            return dt.datetime.strptime(v, "%d.%m.%Y").date() if isinstance(v, str) and len(v) == 10 else None
        except ValueError:
            return None

    monkeypatch.setattr(feed_model, "as_day", day)
    for post in model.posts:
        if post["post_id"] in rejected:
            body = feed_model.parse_body(post["body"])
            bad = feed_model.validate(body, set(model.products)) if isinstance(body, list) and body else None
            if isinstance(body, list) and body and bad is None:
                model.apply(body, post["received_at"])
            else:
                failed[post["post_id"]] = bad
    out = str(tmp_path / "retry")
    assert table(jobs.retry_rejected_posts(spark, d, out_dir=out), "order_id") == plain(model.orders)
    store = replay.read_committed(spark, out)
    assert table(store.clients, "client_id") == plain(model.clients)
    assert table(store.products, "sku") == plain(model.products)
    assert store.lines.count() == len(model.lines)
    outcomes = spark.read.parquet(os.path.join(out, "post_outcomes.parquet")).where("not accepted").collect()
    assert {r.post_id: r.reject_pos for r in outcomes} == failed and len(failed) < len(rejected)
    assert spark.read.parquet(os.path.join(out, "quarantine.parquet")).count() == len(failed)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_follows_each_post(spark, data_root, folder):
    """Each order's states against the model, a post at a time."""
    d = f"{data_root}/{folder}"
    model = feed_model.Model(d)
    accepted = set(feed_model.Model(d).run().accepted)
    values = lambda o: (o["client_id"], o["date"], o["total_sum"], o["price_type"])
    states = {i: [[None, None, None, *values(o)]] for i, o in model.orders.items()}
    for post in model.posts:
        if post["post_id"] not in accepted:
            continue
        body, at = feed_model.parse_body(post["body"]), post["received_at"].replace(tzinfo=None)
        model.apply(body, post["received_at"])
        for key in {feed_model.order_key(r) for r in body} - {None}:
            if key in states and states[key][-1][2] is None:
                states[key][-1][2] = at
            if any(r["confirmed"] and feed_model.order_key(r) == key for r in body):
                states.setdefault(key, []).append([post["post_id"], at, None, *values(model.orders[key])])
    history = jobs.order_history(spark, d)
    got = {(r.order_id, r.version): list(r[2:]) for r in history.collect()}
    assert got == {(i, v): s for i, group in states.items() for v, s in enumerate(group, 1)}
    columns = ["order_id", "client_id", "date", "total_sum", "price_type"]
    current = history.where("valid_to is null").select(columns)
    assert rows(current) == sorted([tuple(o[c] for c in columns) for o in model.orders.values()], key=repr)
    assert rows(orders_as_of(history, F.lit("2000-01-01").cast("timestamp")).select(columns)) == rows(
        read_store(spark, d).orders.select(columns))


def test_a_date_format_names_each_part_once(spark):
    store = golden.store(spark)
    with pytest.raises(ValueError):
        ChangeFeed(golden.posts(spark, []), store.products, "DD.MM").status
    sent = order("o7", "c7", "Fir", "03/30/2024", 40.5, [line("s5", "Plum", 3, 13.5, 40.5, 6.75)])
    feed = ChangeFeed(golden.posts(spark, [sent]), store.products, "MM/DD/YYYY")
    assert order_history(store.orders, feed.accepted_records).where("post_id is not null").first().date == dt.date(2024, 3, 30)
