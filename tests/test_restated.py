"""Monthly client sales brought up to date by changed orders alone, against the full table."""

import datetime as dt
from decimal import Decimal

import golden
from golden import line, order

from salesfold import jobs
from salesfold.operators.changes import ChangeFeed
from salesfold.operators.restated import monthly_sales
from salesfold.plans.replay import read_committed, replay_feed


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refreshed_months_equal_the_full_table(spark, sf001, tmp_path):
    out = str(tmp_path / "monthly")
    restated = jobs.refresh_monthly_sales(spark, sf001, out)
    store = read_committed(spark, out)
    full = monthly_sales(store.orders, store.clients)
    assert rows(spark.read.parquet(f"{out}/monthly_sales.parquet")) == rows(full.select("client", "month", "orders", "revenue"))
    before = {r[:2]: r[2:] for r in rows(monthly_sales(*[spark.read.parquet(f"{sf001}/{t}.parquet")
                                                         for t in ("order_headers", "client_registry")]))}
    after = {r[:2]: r[2:] for r in rows(full)}
    none = (0, Decimal(0))
    want = {k: (*before.get(k, none), *after.get(k, none)) for k in before.keys() | after.keys()
            if before.get(k, none) != after.get(k, none)}
    assert {tuple(r[:2]): tuple(r[2:]) for r in restated.collect()} == want and want


def test_a_moved_order_is_restated_in_both_months(spark, tmp_path):
    """Order o1 of Alder moves from January to March; o3 of Birch is deleted; a new client buys."""
    root = golden.write(spark, str(tmp_path / "store"))
    sent = [order("o1", "c1", "Alder", "2024-03-05", 300, [line("s1", "Mint", 2, 100, 200)]),
            order("o3", "c2", "Birch", "2024-01-31", 100, [], confirmed=False),
            order("o9", "c9", "Gorse", "2024-03-06", 7, [line("s1", "Mint", 1, 7, 7)])]
    golden.posts(spark, sent).write.parquet(f"{root}/order_posts.parquet")
    got = {(r.client, r.month.month): tuple(r[2:]) for r in jobs.refresh_monthly_sales(spark, root).collect()}
    assert got == {("Alder", 1): (1, 300, 0, 0), ("Alder", 3): (1, 500, 2, 800), ("Birch", 1): (2, 150, 1, 50),
                   ("Gorse", 3): (0, 0, 1, 7)}
    store = golden.store(spark)
    final = replay_feed(store, ChangeFeed(golden.posts(spark, sent), store.products))
    assert final.orders.where("order_id = 'o1'").first().date == dt.date(2024, 3, 5)
