"""A plain-Python model of the ingest, applied one post at a time.

It follows the ingest rules literally (posts in arrival order, deletes before
upserts within a post, the last record of an order winning) with ordinary
dictionaries, so the set-based Spark merges can be checked against it.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

RECORD_KEYS = ("id", "client", "date", "total_sum", "price_type", "confirmed", "items")
LINE_KEYS = ("id", "name", "pcs", "price", "sum", "VAT", "selfcost")
DATE_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$")


def read_rows(path):
    return pq.read_table(path).to_pylist()


def _strict(const):
    raise ValueError(const)


def parse_body(body):
    try:
        return json.loads(body, parse_float=Decimal, parse_constant=_strict)
    except (ValueError, TypeError):
        return None


def as_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    return str(v)


def as_number(v, places):
    if v is None or isinstance(v, (bool, dict, list)):
        return None
    try:
        d = Decimal(str(v).strip()) if isinstance(v, str) else Decimal(v)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    digits = 14 if places == 2 else 15
    if abs(q) >= Decimal(10) ** (digits - places):
        return None
    return q


def as_day(v):
    if not isinstance(v, str) or not DATE_TEXT.match(v):
        return None
    try:
        return dt.date.fromisoformat(v[:10])
    except ValueError:
        return None


def order_key(r):
    k = as_text(r.get("order_id")) if "order_id" in r else None
    return k if k is not None else as_text(r.get("id"))


def client_key(r):
    k = as_text(r.get("client_id")) if "client_id" in r else None
    return k if k is not None else as_text(r.get("client"))


def record_fails(r, known_skus, named_in_post):
    if not isinstance(r, dict) or any(k not in r for k in RECORD_KEYS):
        return True
    if not isinstance(r["confirmed"], bool) or not isinstance(r["items"], list):
        return True
    if not r["confirmed"]:
        return False
    if not r["items"]:
        return True
    if (as_text(r["id"]) is None or as_text(r["client"]) is None or as_day(r["date"]) is None
            or as_number(r["total_sum"], 2) is None or as_text(r["price_type"]) is None):
        return True
    for x in r["items"]:
        if not isinstance(x, dict) or any(k not in x for k in LINE_KEYS):
            return True
        if (as_text(x["id"]) is None or as_number(x["pcs"], 3) is None or as_number(x["price"], 2) is None
                or as_number(x["sum"], 2) is None):
            return True
    for x in r["items"]:
        sku = as_text(x["id"])
        if x["name"] is None and sku not in known_skus and sku not in named_in_post:
            return True
    return False


def validate(records, known_skus):
    """Position of the first failing record, or None when the post is accepted."""
    named = set()
    for r in records:
        if isinstance(r, dict) and r.get("confirmed") is True and isinstance(r.get("items"), list):
            for x in r["items"]:
                if isinstance(x, dict) and x.get("name") is not None and as_text(x.get("id")) is not None:
                    named.add(as_text(x["id"]))
    for i, r in enumerate(records):
        if record_fails(r, known_skus, named):
            return i
    return None


class Model:
    def __init__(self, tables_dir):
        self.clients = {r["client_id"]: r for r in read_rows(f"{tables_dir}/client_registry.parquet")}
        self.products = {r["sku"]: r for r in read_rows(f"{tables_dir}/product_catalog.parquet")}
        self.orders = {r["order_id"]: r for r in read_rows(f"{tables_dir}/order_headers.parquet")}
        self.lines = {(r["order_id"], r["line_no"]): r for r in read_rows(f"{tables_dir}/order_lines.parquet")}
        posts = {}
        for r in read_rows(f"{tables_dir}/order_posts.parquet"):
            posts.setdefault(r["post_id"], r)
        self.posts = sorted(posts.values(), key=lambda r: (r["received_at"], r["post_id"]))
        self.rejected = {}
        self.accepted = []

    def run(self, replace_lines=False):
        for post in self.posts:
            body = parse_body(post["body"])
            if not isinstance(body, list) or not body:
                self.rejected[post["post_id"]] = None
                continue
            bad = validate(body, set(self.products))
            if bad is not None:
                self.rejected[post["post_id"]] = bad
                continue
            self.accepted.append(post["post_id"])
            self.apply(body, post["received_at"], replace_lines)
        return self

    def apply(self, records, at, replace_lines=False, deletes=True, upserts=True):
        if deletes:
            for r in records:
                if r["confirmed"] is False:
                    key = order_key(r)
                    self.orders.pop(key, None)
                    for k in [k for k in self.lines if k[0] == key]:
                        del self.lines[k]
        if not upserts:
            return
        for r in records:
            if r["confirmed"] is not True:
                continue
            ck = client_key(r)
            if ck not in self.clients:
                self.clients[ck] = dict(client_id=ck, client_name=as_text(r["client"]), email=None, phone=None,
                                        address=None, created_at=at, updated_at=at)
            key = order_key(r)
            values = dict(client_id=ck, date=as_day(r["date"]), total_sum=as_number(r["total_sum"], 2),
                          price_type=as_text(r["price_type"]))
            if key in self.orders:
                self.orders[key] = {**self.orders[key], **values, "updated_at": at}
            else:
                self.orders[key] = dict(order_id=key, **values, status="confirmed", created_at=at, updated_at=at)
            if replace_lines:
                for k in [k for k in self.lines if k[0] == key]:
                    del self.lines[k]
            for i, x in enumerate(r["items"], start=1):
                row = dict(order_id=key, line_no=i, sku=as_text(x["id"]), product_name=as_text(x["name"]),
                           qty=as_number(x["pcs"], 3), price=as_number(x["price"], 2),
                           total=as_number(x["sum"], 2), vat=as_number(x["VAT"], 2),
                           selfcost=as_number(x["selfcost"], 2))
                old = self.lines.get((key, i))
                row["created_at"] = old["created_at"] if old else at
                self.lines[(key, i)] = row
        for r in records:
            if r["confirmed"] is not True:
                continue
            for x in r["items"]:
                sku = as_text(x["id"])
                if sku not in self.products:
                    name = next((as_text(y["name"]) for rr in records if rr["confirmed"] is True
                                 for y in rr["items"] if as_text(y["id"]) == sku and y["name"] is not None), None)
                    self.products[sku] = dict(sku=sku, product_name=name, category=None, brand=None,
                                              description=None, unit_price=None, cost_price=None,
                                              is_active=True, created_at=at, updated_at=at)
