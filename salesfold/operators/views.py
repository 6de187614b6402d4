"""The two base views every report reads, and orders with their lines.

Orders and lines join their client on ``client_id`` (inner): an order whose
client is missing drops out, as it would from any report.  Reports group by the
client *name* and the line's item *label*, so namesakes merge and a renamed
product splits; that is what the sales team sees and asks about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.functions import sqltext
from salesfold.functions.periods import ALL_HISTORY, DayRange
from salesfold.sources.store import Store


def order_view(store: Store, period: DayRange = ALL_HISTORY) -> DataFrame:
    """One row per order: ``order_id, client, date, total_sum, price_type``."""
    orders = store.orders.where(period.test("date")).select(
        "order_id", "client_id", "date", "total_sum", "price_type")
    clients = store.clients.select("client_id", F.col("client_name").alias("client"))
    return orders.join(clients, "client_id", "inner").select(
        "order_id", "client", "date", "total_sum", "price_type")


def orders_per_client_id(store: Store, period: DayRange, measures: list[F.Column], keys: list[F.Column]) -> DataFrame:
    """``client``, ``keys`` and the aggregates ``measures`` of each client id's orders.

    Orders are aggregated before they meet the client's name, so however many
    orders a client has, the join sees one row of it per key.  Ids that share a
    name are still apart; reports combine them.
    """
    per_id = store.orders.where(period.test("date")).groupBy("client_id", *keys).agg(*measures)
    clients = store.clients.select("client_id", F.col("client_name").alias("client"))
    return per_id.join(clients, "client_id", "inner").drop("client_id")


def item_label(product_name: str = "product_name", sku: str = "sku") -> F.Column:
    """The line's own product name, or its SKU when the name is NULL."""
    return F.coalesce(F.col(product_name), F.col(sku))


def line_view(store: Store, period: DayRange = ALL_HISTORY) -> DataFrame:
    """One row per order line: ``client, date, order_id, item, line_total``.

    Orders meet their clients first (an orders-sized join), so the lines, the
    largest table, are shuffled at most once, by order id.
    """
    orders = store.orders.where(period.test("date")).select("order_id", "client_id", "date")
    clients = store.clients.select("client_id", F.col("client_name").alias("client"))
    order_client = orders.join(clients, "client_id", "inner").select("order_id", "date", "client")
    lines = store.lines.select("order_id", "sku", "product_name", "total")
    return (lines.join(order_client, "order_id", "inner")
            .select("client", "date", "order_id", item_label().alias("item"),
                    F.col("total").alias("line_total")))


def orders_with_lines(store: Store) -> DataFrame:
    """Every order with each of its lines; an order without lines keeps one null-padded row."""
    orders = store.orders.select("order_id", "client_id", "date", "total_sum", "price_type")
    lines = store.lines.select("order_id", "line_no", "sku", "product_name", "qty", "price",
                               "total", "vat", "selfcost")
    return orders.join(lines, "order_id", "left")


# Reference SQL of the views (DuckDB, tables registered under their names).
ORDER_VIEW_SQL = sqltext.ORDER_VIEW
LINE_VIEW_SQL = sqltext.LINE_VIEW
ORDERS_WITH_LINES_SQL = """
SELECT o.order_id, o.client_id, o.date, o.total_sum, o.price_type,
       l.line_no, l.sku, l.product_name, l.qty, l.price, l.total, l.vat, l.selfcost
FROM order_headers o LEFT JOIN order_lines l ON o.order_id = l.order_id
"""
