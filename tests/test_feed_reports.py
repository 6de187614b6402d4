"""What the change feed brings and what single posts do to each table, against a plain-Python account."""

import datetime as dt
from collections import defaultdict

import pytest
from feed_model import Model, as_day, as_text, client_key, order_key, parse_body

from salesfold import jobs
from salesfold.operators import changes, merge
from salesfold.operators.changes import ChangeFeed
from salesfold.plans import replay
from salesfold.sources.store import read_posts, read_store


def _plain(v):
    return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def _rows(rows):
    return sorted((tuple(map(_plain, r)) for r in rows), key=repr)


def _by_key(df, *keys):
    out = {tuple(r[k] for k in keys): {k: _plain(v) for k, v in r.asDict().items()} for r in df.collect()}
    return {k[0] if len(k) == 1 else k: v for k, v in out.items()}


def _model_table(rows):
    return {k: {c: _plain(v) for c, v in r.items()} for k, r in rows.items()}


class Case:
    def __init__(self, spark, folder):
        self.folder = folder
        self.store = read_store(spark, folder)
        self.feed = ChangeFeed(read_posts(spark, folder), self.store.products)
        self.given, self.replayed = Model(folder), Model(folder).run()
        self.posts = {p["post_id"]: (p, parse_body(p["body"])) for p in self.given.posts
                      if p["post_id"] in self.replayed.accepted}
        #: (post, position, record) in order of arrival
        self.records = [(post, pos, r) for post, body in self.posts.values() for pos, r in enumerate(body)]

    def ranked(self):
        """Records in the order in which they take effect: within a post, deletes come first."""
        return sorted(self.records, key=lambda x: (x[0]["received_at"], x[0]["post_id"], x[2]["confirmed"], x[1]))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    return Case(spark, f"{data_root}/{request.param}")


def test_delete_requests(case):
    want = [(p["post_id"], p["received_at"], pos, order_key(r), order_key(r) in case.given.orders)
            for p, pos, r in case.records if not r["confirmed"]]
    assert want and _rows(changes.order_delete_requests(case.feed, case.store.orders).collect()) == _rows(want)


def test_new_clients_and_products(case):
    clients, products = {}, {}
    for p, _, r in case.records:
        if not r["confirmed"]:
            continue
        if client_key(r) not in case.given.clients:
            clients.setdefault(client_key(r), [as_text(r["client"]), p["post_id"], 0])[2] += 1
        for x in r["items"]:
            if as_text(x["id"]) not in case.given.products:
                new = products.setdefault(as_text(x["id"]), [None, p["post_id"], 0])
                new[0] = as_text(x["name"]) if new[0] is None else new[0]
                new[2] += 1
    for got, want in [(changes.new_clients_in_posts(case.feed, case.store.clients), clients),
                      (changes.new_products_in_posts(case.feed, case.store.products), products)]:
        assert _rows(got.collect()) == _rows((k, *v) for k, v in want.items())


@pytest.mark.parametrize("days", [0, 30])
def test_late_changes(case, days):
    want = []
    for p, pos, r in case.records:
        lag = (p["received_at"].date() - as_day(r["date"])).days if r["confirmed"] else 0
        if r["confirmed"] and (lag > days or lag < 0):
            want.append((p["post_id"], pos, order_key(r), as_day(r["date"]), p["received_at"], lag))
    assert _rows(changes.late_order_changes(case.feed, days).collect()) == _rows(want)


def test_affected_months(case):
    touched, deleted = defaultdict(set), defaultdict(set)
    for _, _, r in case.records:
        key = order_key(r)
        if key in case.given.orders:
            month = case.given.orders[key]["date"].replace(day=1)
            touched[month].add(key)
            if not r["confirmed"]:
                deleted[month].add(key)
        if r["confirmed"]:
            touched[as_day(r["date"]).replace(day=1)].add(key)
    want = [(m, len(keys), len(deleted[m])) for m, keys in touched.items()]
    assert _rows(replay.affected_report_months(case.feed, case.store.orders).collect()) == _rows(want)


def test_net_change_of_each_order_and_lines_left_behind(case):
    last, last_delete = {}, {}
    for p, pos, r in case.ranked():
        last[order_key(r)] = (p["post_id"], pos, r)
        if not r["confirmed"]:
            last_delete[order_key(r)] = p["post_id"]
    want = [(k, "upsert" if r["confirmed"] else "delete", post, pos, last_delete.get(k))
            for k, (post, pos, r) in last.items()]
    columns = ["order_id", "action", "post_id", "pos", "last_delete_post_id"]
    assert _rows(merge.compact_order_changes(case.feed.accepted_records).select(columns).collect()) == _rows(want)

    stale = [(k, n, line["sku"], line["total"], last[k][0]) for (k, n), line in case.replayed.lines.items()
             if k in last and last[k][2]["confirmed"] and n > len(last[k][2]["items"])]
    lines = replay.replay_feed(case.store, case.feed).lines
    assert _rows(replay.stale_order_lines(case.feed, lines).collect()) == _rows(stale)


def test_single_steps_of_one_post(case):
    post_id = replay.largest_accepted_post(case.feed)
    post, body = case.posts[post_id]
    one = case.feed.for_post(post_id)
    upserted, deleted = Model(case.folder), Model(case.folder)
    upserted.apply(body, post["received_at"], deletes=False)
    deleted.apply(body, post["received_at"], upserts=False)

    orders = merge.merge_orders(case.store.orders, one.records, deletes=False)
    assert _by_key(orders, "order_id") == _model_table(upserted.orders)
    lines = merge.merge_lines(case.store.lines, one.records, one.lines, deletes=False)
    assert _by_key(lines, "order_id", "line_no") == _model_table(upserted.lines)
    products = merge.register_products(case.store.products, one.lines)
    assert _by_key(products, "sku") == _model_table(upserted.products)
    orders, lines = merge.delete_orders_cascade(case.store.orders, case.store.lines, one.records)
    assert _by_key(orders, "order_id") == _model_table(deleted.orders)
    assert _by_key(lines, "order_id", "line_no") == _model_table(deleted.lines)


@pytest.mark.parametrize("exact, estimated", [(jobs.revenue_by_client, jobs.revenue_by_client_approx),
                                              (jobs.revenue_by_item, jobs.revenue_by_item_approx)])
def test_estimated_order_counts(spark, sf001, exact, estimated):
    want = {r[0]: (r.total_revenue, r.orders_count) for r in exact(spark, sf001).collect()}
    got = {r[0]: (r.total_revenue, r.orders_count) for r in estimated(spark, sf001).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(abs(got[k][1] - n) <= 0.05 * n for k, (_, n) in want.items())
