"""A tiny store whose report results are worked out by hand.

All names, ids and amounts are made up for the tests.  Six clients (c4 is a
namesake of c1; c6 never orders), four SKUs (s2 shares s1's name), six orders
(o6 has no lines, o5's line has no name).
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from salesfold import schemas
from salesfold.sources.store import Store

AUDIT = dt.datetime(2024, 1, 1, 0, 0)
AS_OF = dt.datetime(2024, 3, 31, 12, 0)

CLIENTS = [("c1", "Alder"), ("c2", "Birch"), ("c3", "Cedar"), ("c4", "Alder"), ("c5", "Dune"), ("c6", "Elm")]
PRODUCTS = [("s1", "Mint"), ("s2", "Mint"), ("s3", "Lime"), ("s4", "Sage")]
ORDERS = [
    ("o1", "c1", dt.date(2024, 1, 1), D("300.00")),
    ("o2", "c4", dt.date(2024, 3, 31), D("500.00")),
    ("o3", "c2", dt.date(2024, 1, 31), D("100.00")),
    ("o4", "c2", dt.date(2024, 1, 31), D("50.00")),
    ("o5", "c3", dt.date(2024, 3, 1), D("30.00")),
    ("o6", "c5", dt.date(2024, 3, 2), D("20.00")),
]
LINES = [
    ("o1", 1, "s1", "Mint", D("2"), D("100"), D("200")),
    ("o1", 2, "s1", "Mint", D("1"), D("100"), D("100")),
    ("o2", 1, "s2", "Mint", D("5"), D("100"), D("500")),
    ("o3", 1, "s3", "Lime", D("4"), D("25"), D("100")),
    ("o4", 1, "s3", "Lime", D("2"), D("25"), D("50")),
    ("o5", 1, "s4", None, D("1.5"), D("20"), D("30")),
]


def store(spark) -> Store:
    clients = spark.createDataFrame(
        [(c, n, None, None, None, AUDIT, AUDIT) for c, n in CLIENTS], schemas.CLIENTS)
    products = spark.createDataFrame(
        [(s, n, None, None, None, None, None, True, AUDIT, AUDIT) for s, n in PRODUCTS], schemas.PRODUCTS)
    orders = spark.createDataFrame(
        [(o, c, d, t, "retail", "confirmed", AUDIT, AUDIT) for o, c, d, t in ORDERS], schemas.ORDERS)
    lines = spark.createDataFrame(
        [(o, n, s, p, q, pr, t, D("1.00"), None, AUDIT) for o, n, s, p, q, pr, t in LINES], schemas.LINES)
    return Store(clients, products, orders, lines)


def write(spark, root: str) -> str:
    from salesfold.sources.store import write_store
    write_store(store(spark), root)
    return root


def posts(spark, *batches, start=dt.datetime(2024, 4, 1, 10, 0)):
    """A posts table: one post per body (JSON text or Python value), an hour apart."""
    rows = []
    for i, b in enumerate(batches):
        body = b if isinstance(b, str) else json.dumps(b)
        rows.append((i + 1, start + dt.timedelta(hours=i), body))
    return spark.createDataFrame(rows, schemas.POSTS)


def order(oid, client_id, client, date, total, items, confirmed=True, **extra):
    rec = {"id": oid, "client_id": client_id, "client": client, "date": date, "total_sum": total,
           "price_type": "retail", "confirmed": confirmed, "items": items}
    if client_id is None:
        del rec["client_id"]
    rec.update(extra)
    return rec


def line(sku, name, pcs, price, total, vat=None, selfcost=None):
    return {"id": sku, "name": name, "pcs": pcs, "price": price, "sum": total, "VAT": vat, "selfcost": selfcost}
