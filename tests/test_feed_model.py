"""The set-based replay against a post-by-post model, on the shared test tables."""

import datetime as dt

import pytest
from feed_model import Model

from salesfold import jobs
from salesfold.operators import changes, merge
from salesfold.operators.changes import ChangeFeed
from salesfold.plans import replay
from salesfold.sources.store import read_posts, read_store


def _norm(v):
    return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def _table(df, key):
    return {key(r): {k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root, tmp_path_factory):
    d = f"{data_root}/{request.param}"
    model = Model(d).run()
    out = str(tmp_path_factory.mktemp("replay"))
    return d, model, jobs.replay_store(spark, d, out)


def test_rejections_match(spark, case):
    d, model, _ = case
    got = {r.post_id: r.reject_pos for r in jobs.validate_order_posts(spark, d).collect()}
    assert got == model.rejected


def test_replayed_tables_match(case):
    _, model, st = case
    for df, exp, key in [(st.orders, model.orders, lambda r: r.order_id),
                         (st.lines, model.lines, lambda r: (r.order_id, r.line_no)),
                         (st.clients, model.clients, lambda r: r.client_id),
                         (st.products, model.products, lambda r: r.sku)]:
        want = {k: {kk: _norm(vv) for kk, vv in v.items()} for k, v in exp.items()}
        assert _table(df, key) == want


def test_replay_keeps_constraints(spark, case):
    _, _, st = case
    from salesfold.operators.quality import check_constraints
    bad = check_constraints(st.as_dict()).where("rule <> 'not_null:product_name'").collect()
    assert bad == []


def test_compaction_matches_last_record(spark, case):
    d, model, _ = case
    store = read_store(spark, d)
    feed = ChangeFeed(read_posts(spark, d), store.products)
    compact = {r.order_id: r for r in merge.compact_order_changes(feed.accepted_records).collect()}
    for oid, row in compact.items():
        assert (row.action == "upsert") == (oid in model.orders)


def test_single_post_apply_equals_model(spark, case):
    d, _, _ = case
    store = read_store(spark, d)
    feed = ChangeFeed(read_posts(spark, d), store.products)
    pid = replay.largest_accepted_post(feed)
    one = replay.apply_post(store, feed, pid)
    posts = {r["post_id"]: r for r in Model(d).posts}
    import json
    from decimal import Decimal
    m = Model(d)
    body = json.loads(posts[pid]["body"], parse_float=Decimal)
    m.apply(body, posts[pid]["received_at"])
    assert _table(one.orders, lambda r: r.order_id) == {
        k: {kk: _norm(vv) for kk, vv in v.items()} for k, v in m.orders.items()}
    assert _table(one.lines, lambda r: (r.order_id, r.line_no)) == {
        k: {kk: _norm(vv) for kk, vv in v.items()} for k, v in m.lines.items()}


def test_single_table_replays_match(spark, case, tmp_path):
    d, model, _ = case
    got = jobs.replay_order_lines(spark, d, str(tmp_path / "lines"))
    assert _table(got, lambda r: (r.order_id, r.line_no)) == {
        k: {kk: _norm(vv) for kk, vv in v.items()} for k, v in model.lines.items()}
    got = jobs.replay_product_catalog(spark, d, str(tmp_path / "products"))
    assert _table(got, lambda r: r.sku) == {
        k: {kk: _norm(vv) for kk, vv in v.items()} for k, v in model.products.items()}
