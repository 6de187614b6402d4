"""Streams over a landing folder: ingest equals the replay, across a restart and repeats."""

import os
from collections import defaultdict

import pytest
from feed_model import Model, parse_body
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesfold import jobs
from salesfold.sources.store import read_posts, read_store
from salesfold.streaming import archive, ingest, state


def land(spark, tables_dir, landing, chunk_ids):
    """Land the first (1) or second (2) half of the posts by arrival time as a file."""
    posts = read_posts(spark, tables_dir).withColumn("_t", F.col("received_at").cast("double"))
    (mid,) = posts.approxQuantile("_t", [0.5], 0.001)
    chunked = posts.withColumn("_c", F.when(F.col("_t") > F.lit(mid), 2).otherwise(1))
    for c in chunk_ids:
        chunked.where(F.col("_c") == c).drop("_c", "_t").coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def streamed(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    landing, st, ckpt = (os.path.join(root, p) for p in ("landing", "state", "ckpt"))
    for part in ([1], [2, 1]):  # the second run also re-delivers the first half
        land(spark, sf001, landing, part)
        q = ingest.start_order_ingest(ingest.read_post_stream(spark, landing, files_per_batch=1),
                                      sf001, st, ckpt, available_now=True)
        q.awaitTermination()
    return st


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_equals_replay(spark, sf001, streamed, tmp_path):
    final = ingest.current_store(spark, streamed, sf001)
    replayed = jobs.replay_store(spark, sf001, str(tmp_path / "r"))
    assert _rows(final.orders) == _rows(replayed.orders)
    assert _rows(final.lines) == _rows(replayed.lines)
    assert _rows(final.clients) == _rows(replayed.clients)
    assert _rows(final.products) == _rows(replayed.products)


def test_outcomes_once_per_post(spark, sf001, streamed):
    out = ingest.post_outcomes(spark, streamed)
    ids = [r.post_id for r in out.collect()]
    assert len(ids) == len(set(ids)) == read_posts(spark, sf001).select("post_id").distinct().count()
    rejected = {r.post_id for r in out.where(~F.col("accepted")).collect()}
    assert rejected == {r.post_id for r in jobs.validate_order_posts(spark, sf001).collect()}


def test_daily_sales_follow_the_stream(spark, sf001, streamed):
    final = ingest.current_store(spark, streamed, sf001)
    want = ingest.daily_figures(final.orders)
    assert _rows(ingest.current_daily_sales(spark, streamed, sf001)) == _rows(want)


def test_daily_figures_exist_after_each_post(spark, sf001, streamed):
    """The changes summed up to any post against the model, a post at a time."""
    model = Model(sf001)
    accepted = set(Model(sf001).run().accepted)
    versions = ingest.versions_before(spark, streamed, sf001)
    changes = defaultdict(list)
    for r in versions.changes(spark, ingest.DAILY_CHANGES).collect():
        changes[r.post_id].append(r)
    figures = {r.date: (r.order_count, r.daily_total) for r in ingest.daily_figures(read_store(spark, sf001).orders).collect()}
    for post in model.posts:
        if post["post_id"] in accepted:
            model.apply(parse_body(post["body"]), post["received_at"])
            for r in changes[post["post_id"]]:
                n, total = figures.get(r.date, (0, 0))
                figures[r.date] = (n + r.order_count, total + r.daily_total)
            want = defaultdict(lambda: (0, 0))
            for o in model.orders.values():
                n, total = want[o["date"]]
                want[o["date"]] = (n + 1, total + o["total_sum"])
            assert {d: x for d, x in figures.items() if x[0]} == want
    assert len(accepted) > 5


def test_a_batch_writes_its_changes_and_sometimes_the_store(spark, sf001, streamed, tmp_path):
    """Versions hold no stored tables until they are folded in; folding changes no result."""
    assert all(not os.path.exists(os.path.join(f, "order_headers.parquet")) for f in state.committed_versions(spark, streamed).values())
    posts = read_posts(spark, sf001).dropDuplicates(["post_id"]).withColumn("n", F.ntile(4).over(Window.orderBy("received_at", "post_id")))
    folded = str(tmp_path / "state")
    for n in range(4):
        ingest.apply_batch(sf001, folded, fold_after=2)(posts.where(F.col("n") == n + 1).drop("n"), n)
    held = [os.path.exists(os.path.join(f, "order_headers.parquet")) for f in state.committed_versions(spark, folded).values()]
    assert held == [False, True, False, True]
    want = ingest.current_store(spark, streamed, sf001).as_dict()
    for name, df in ingest.current_store(spark, folded, sf001).as_dict().items():
        assert _rows(df) == _rows(want[name]), name
    assert _rows(ingest.current_daily_sales(spark, folded, sf001)) == _rows(ingest.current_daily_sales(spark, streamed, sf001))


def test_archive_stream_keeps_each_post_once_and_exact(spark, sf001, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "archive", "ckpt"))
    for part in ([1], [2, 2]):
        land(spark, sf001, landing, part)
        archive.start_archive(ingest.read_post_stream(spark, landing), out, ckpt, available_now=True).awaitTermination()
    got = {r.post_id: (r.received_at, r.body) for r in archive.read_archive(spark, out).collect()}
    want = {r.post_id: (r.received_at, r.body) for r in read_posts(spark, sf001).collect()}
    assert got == want
    batch = jobs.archive_raw_posts(spark, sf001, str(tmp_path / "batch"))
    assert _rows(batch) == _rows(archive.read_archive(spark, out))
    jobs.archive_raw_posts(spark, sf001, str(tmp_path / "batch"))  # a second run adds nothing
    assert _rows(archive.read_archive(spark, str(tmp_path / "batch"))) == _rows(archive.read_archive(spark, out))


def test_a_committed_batch_is_not_applied_again(spark, sf001, streamed):
    before = state.committed_versions(spark, streamed)
    ingest.apply_batch(sf001, streamed)(read_posts(spark, sf001), max(before))
    assert state.committed_versions(spark, streamed) == before


def test_batch_ingest_reports_what_the_stream_recorded(spark, sf001, streamed, tmp_path):
    out = str(tmp_path / "ingest")
    got = jobs.ingest_order_posts(spark, sf001, out)
    assert _rows(got) == _rows(ingest.post_outcomes(spark, streamed).select(*got.columns))
    quarantined = {r.post_id for r in spark.read.parquet(os.path.join(out, "quarantine.parquet")).collect()}
    assert quarantined == {r.post_id for r in got.collect() if not r.accepted}
    with pytest.raises(AnalysisException):  # a used folder is refused, and its tables stay
        jobs.ingest_order_posts(spark, sf001, out)
