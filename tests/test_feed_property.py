"""Random made-up feeds over the golden store: set-based replay equals post-by-post application."""

import datetime as dt
import json

import golden
from feed_model import Model
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesfold.operators.changes import ChangeFeed
from salesfold.plans.replay import replay_feed
from salesfold.sources.store import write_store

ORDER_IDS = ["o1", "o2", "o3", "o7", "o8"]
SKUS = ["s1", "s3", "n1", "n2"]

line_st = st.builds(
    lambda sku, named, pcs, vat: {"id": sku, "name": (f"P-{sku}" if named else None), "pcs": pcs,
                                  "price": 2.5, "sum": round(pcs * 2.5, 2), "VAT": vat, "selfcost": None},
    st.sampled_from(SKUS), st.booleans(), st.integers(1, 5), st.sampled_from([None, 0.5]))

record_st = st.builds(
    lambda oid, confirmed, items, client, bad: (
        {"id": oid, "client_id": client, "client": f"Name {client}", "date": "2024-03-30",
         "total_sum": 10 if not bad else "n/a", "price_type": "retail", "confirmed": confirmed,
         "items": items if confirmed else []}),
    st.sampled_from(ORDER_IDS), st.booleans(), st.lists(line_st, min_size=1, max_size=3),
    st.sampled_from(["c1", "c2", "c9"]), st.integers(0, 9).map(lambda x: x == 0))

feed_st = st.lists(st.lists(record_st, min_size=1, max_size=4), min_size=1, max_size=5)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed_st)
def test_random_feeds_match_sequential_model(spark, tmp_path_factory, bodies):
    root = str(tmp_path_factory.mktemp("store"))
    store = golden.store(spark)
    write_store(store, root)
    posts = golden.posts(spark, *bodies)
    posts.write.parquet(f"{root}/order_posts.parquet")
    model = Model(root).run()
    out = replay_feed(store, ChangeFeed(posts, store.products))

    def table(df, key):
        return {key(r): {k: (v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v)
                         for k, v in r.asDict().items()} for r in df.collect()}

    def want(d):
        return {k: {kk: (vv.replace(tzinfo=None) if isinstance(vv, dt.datetime) else vv)
                    for kk, vv in v.items()} for k, v in d.items()}

    assert table(out.orders, lambda r: r.order_id) == want(model.orders), json.dumps(bodies)
    assert table(out.lines, lambda r: (r.order_id, r.line_no)) == want(model.lines)
    assert table(out.clients, lambda r: r.client_id) == want(model.clients)
    assert table(out.products, lambda r: r.sku) == want(model.products)
