"""Applying made-up change posts to the golden store."""

import datetime as dt
from decimal import Decimal as D

import golden
from golden import line, order

from salesfold.operators import changes
from salesfold.operators.changes import ChangeFeed
from salesfold.plans.replay import apply_post, replay_feed

T0 = dt.datetime(2024, 4, 1, 10, 0)


def run(spark, *bodies, replace_lines=False):
    st = golden.store(spark)
    feed = ChangeFeed(golden.posts(spark, *bodies), st.products)
    out = replay_feed(st, feed, replace_lines)
    return feed, {
        "orders": {r.order_id: r for r in out.orders.collect()},
        "lines": {(r.order_id, r.line_no): r for r in out.lines.collect()},
        "clients": {r.client_id: r for r in out.clients.collect()},
        "products": {r.sku: r for r in out.products.collect()},
    }


SAMPLE = [order("o7", "c7", "Fir", "2024-03-30", 40.5, [line("s5", "Plum", 3, 13.5, 40.5, 6.75)]),
          order("o1", "c1", "Alder", "2024-01-01", 300, [], confirmed=False)]


def test_sample_batch_adds_and_deletes(spark):
    feed, t = run(spark, SAMPLE)
    assert "o7" in t["orders"] and "o1" not in t["orders"]
    assert t["orders"]["o7"].created_at == T0 and t["orders"]["o7"].status == "confirmed"
    assert ("o1", 1) not in t["lines"] and ("o1", 2) not in t["lines"]
    assert t["lines"][("o7", 1)].vat == D("6.75") and t["lines"][("o7", 1)].qty == D("3.000")
    assert "c7" in t["clients"] and "c1" in t["clients"]
    assert t["products"]["s5"].product_name == "Plum" and t["products"]["s5"].is_active
    counts = changes.ingest_counts(feed).collect()[0]
    assert (counts.sales_items_processed, counts.items_processed, counts.total_sales_with_items) == (1, 2, 1)


def test_a_product_that_only_an_earlier_post_names_gets_its_sku_as_name(spark):
    named = [order("o8", "c1", "Alder", "2024-03-30", 10, [line("s9", "Quince", 1, 10, 10)])]
    unnamed = [order("o9", "c1", "Alder", "2024-03-30", 10, [line("s9", None, 1, 10, 10)])]
    st = golden.store(spark)
    feed = ChangeFeed(golden.posts(spark, named, unnamed), st.products)
    last = max(r.post_id for r in feed.status.collect())
    assert {r.sku: r.product_name for r in apply_post(st, feed, last).products.collect()}["s9"] == "s9"


def test_last_duplicate_wins_and_audit_columns(spark):
    o3 = lambda total: order("o3", "c2", "Birch", "2024-01-31", total, [line("s3", "Lime", 4, 25, total)])
    _, t = run(spark, [o3(110), o3(120)])
    row = t["orders"]["o3"]
    assert row.total_sum == D("120.00") and row.created_at == golden.AUDIT and row.updated_at == T0


def test_renamed_client_keeps_first_name(spark):
    _, t = run(spark, [order("o3", "c2", "Birch Renamed", "2024-01-31", 100, [line("s3", "Lime", 4, 25, 100)])])
    assert t["clients"]["c2"].client_name == "Birch"


def test_new_sku_takes_first_name_lines_keep_their_own(spark):
    _, t = run(spark, [order("o8", "c1", "Alder", "2024-03-30", 2,
                             [line("s9", "Kiwi", 1, 1, 1), line("s9", "Kiwi green", 1, 1, 1)])])
    assert t["products"]["s9"].product_name == "Kiwi"
    assert t["lines"][("o8", 2)].product_name == "Kiwi green"


def test_confirm_then_delete_in_one_post_survives_anew(spark):
    _, t = run(spark, [order("o1", "c1", "Alder", "2024-01-01", 99, [line("s1", "Mint", 1, 99, 99)]),
                       order("o1", "c1", "Alder", "2024-01-01", 0, [], confirmed=False)])
    assert t["orders"]["o1"].created_at == T0 and t["orders"]["o1"].total_sum == D("99.00")
    assert ("o1", 1) in t["lines"] and ("o1", 2) not in t["lines"]


def test_same_records_in_two_posts_delete_last(spark):
    _, t = run(spark, [order("o1", "c1", "Alder", "2024-01-01", 99, [line("s1", "Mint", 1, 99, 99)])],
               [order("o1", "c1", "Alder", "2024-01-01", 0, [], confirmed=False)])
    assert "o1" not in t["orders"] and not [k for k in t["lines"] if k[0] == "o1"]


def test_fewer_lines_leave_stale_lines_unless_replaced(spark):
    body = [order("o1", "c1", "Alder", "2024-01-01", 99, [line("s1", "Mint", 1, 99, 99)])]
    _, t = run(spark, body)
    assert ("o1", 2) in t["lines"] and t["lines"][("o1", 2)].created_at == golden.AUDIT
    _, t = run(spark, body, replace_lines=True)
    assert ("o1", 2) not in t["lines"] and t["lines"][("o1", 1)].created_at == T0


def test_stored_lines_meet_all_changes_in_one_join(spark):
    """Each further join would shuffle the whole table again once the changes are many."""
    st = golden.store(spark)
    feed = ChangeFeed(golden.posts(spark, SAMPLE), st.products)
    merged = replay_feed(st, feed).lines
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert merged.where("order_id = 'o1'").count() == 0


def test_null_vat_replaces_old_value(spark):
    _, t = run(spark, [order("o3", "c2", "Birch", "2024-01-31", 100, [line("s3", "Lime", 4, 25, 100, None)])])
    assert t["lines"][("o3", 1)].vat is None and t["lines"][("o3", 1)].created_at == golden.AUDIT


def test_unknown_delete_changes_nothing(spark):
    _, t = run(spark, [order("zz", "c99", "Nobody", "2024-01-01", 0, [], confirmed=False)])
    assert len(t["orders"]) == 6 and "c99" not in t["clients"]


def test_missing_client_id_uses_name(spark):
    _, t = run(spark, [order("o9", None, "Walnut", "2024-03-30", 1, [line("s1", "Mint", 1, 1, 1)])])
    assert t["orders"]["o9"].client_id == "Walnut" and t["clients"]["Walnut"].client_name == "Walnut"


def test_order_id_key_beats_id(spark):
    rec = order("idx", "c1", "Alder", "2024-03-30", 1, [line("s1", "Mint", 1, 1, 1)], order_id="o10")
    _, t = run(spark, [rec])
    assert "o10" in t["orders"] and "idx" not in t["orders"] and ("o10", 1) in t["lines"]


# Made-up broken bodies, each rejected as a whole.
BAD = [
    ("[]", None),
    ('{"id": "o1"}', None),
    ('[{"id": "o1", "cut', None),
    ([SAMPLE[0], dict(SAMPLE[0], confirmed="true")], 1),
    ([dict(SAMPLE[0], items={})], 0),
    ([{k: v for k, v in SAMPLE[0].items() if k != "date"}], 0),
    ([SAMPLE[1], order("o7", "c7", "Fir", "2024-03-30", 1, [])], 1),
    ([order("o7", "c7", "Fir", "2024-03-30", 1, [{k: v for k, v in line("s1", "Mint", 1, 1, 1).items() if k != "VAT"}])], 0),
    ([order("o7", "c7", "Fir", "2024-03-30", "n/a", [line("s1", "Mint", 1, 1, 1)])], 0),
    ([order("o7", "c7", "Fir", "2024-03-30", 1, [line("s1", "Mint", "n/a", 1, 1)])], 0),
    ([order("o7", "c7", None, "2024-03-30", 1, [line("s1", "Mint", 1, 1, 1)])], 0),
    ([order("o7", "c7", "Fir", "30.03.2024", 1, [line("s1", "Mint", 1, 1, 1)])], 0),
    ([SAMPLE[1], order("o7", "c7", "Fir", "2024-03-30", 1, [line("new", None, 1, 1, 1)])], 1),
]


def test_rejected_posts_change_nothing(spark):
    feed, t = run(spark, *[body for body, _ in BAD])
    status = {r.post_id: r for r in feed.status.collect()}
    for i, (_, pos) in enumerate(BAD, start=1):
        assert not status[i].accepted and status[i].reject_pos == pos and status[i].reason, i
    assert set(t["orders"]) == {o[0] for o in golden.ORDERS}
    assert len(t["lines"]) == len(golden.LINES)


def test_unnamed_sku_accepted_once_an_earlier_post_registers_it(spark):
    first = [order("o7", "c7", "Fir", "2024-03-30", 1, [line("new", "Fig", 1, 1, 1)])]
    second = [order("o8", "c7", "Fir", "2024-03-30", 1, [line("new", None, 1, 1, 1)])]
    feed, t = run(spark, second, first)
    assert [(r.post_id, r.accepted) for r in feed.status.orderBy("post_id").collect()] == [(1, False), (2, True)]
    feed, t = run(spark, first, second)
    assert all(r.accepted for r in feed.status.collect())
    assert t["lines"][("o8", 1)].product_name is None and t["products"]["new"].product_name == "Fig"


def test_apply_single_post_equals_replay_of_it(spark):
    st = golden.store(spark)
    feed = ChangeFeed(golden.posts(spark, SAMPLE), st.products)
    one = apply_post(st, feed, 1)
    whole = replay_feed(st, feed)
    assert sorted(map(tuple, one.orders.collect())) == sorted(map(tuple, whole.orders.collect()))
    assert sorted(map(tuple, one.lines.collect())) == sorted(map(tuple, whole.lines.collect()))
