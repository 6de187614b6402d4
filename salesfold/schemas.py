"""Fixed schemas of the four stored tables.

Money is ``decimal(14,2)``, quantities ``decimal(15,3)``; audit columns are
timestamps.  The non-nullable columns are the store's NOT NULL columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
QUANTITY = T.DecimalType(15, 3)


def _field(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


CLIENTS = T.StructType([
    _field("client_id", T.StringType(), False),
    _field("client_name", T.StringType(), False),
    _field("email", T.StringType()),
    _field("phone", T.StringType()),
    _field("address", T.StringType()),
    _field("created_at", T.TimestampType()),
    _field("updated_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    _field("sku", T.StringType(), False),
    _field("product_name", T.StringType(), False),
    _field("category", T.StringType()),
    _field("brand", T.StringType()),
    _field("description", T.StringType()),
    _field("unit_price", MONEY),
    _field("cost_price", MONEY),
    _field("is_active", T.BooleanType()),
    _field("created_at", T.TimestampType()),
    _field("updated_at", T.TimestampType()),
])

ORDERS = T.StructType([
    _field("order_id", T.StringType(), False),
    _field("client_id", T.StringType(), False),
    _field("date", T.DateType(), False),
    _field("total_sum", MONEY, False),
    _field("price_type", T.StringType(), False),
    _field("status", T.StringType()),
    _field("created_at", T.TimestampType()),
    _field("updated_at", T.TimestampType()),
])

LINES = T.StructType([
    _field("order_id", T.StringType(), False),
    _field("line_no", T.IntegerType(), False),
    _field("sku", T.StringType(), False),
    _field("product_name", T.StringType()),
    _field("qty", QUANTITY, False),
    _field("price", MONEY, False),
    _field("total", MONEY, False),
    _field("vat", MONEY),
    _field("selfcost", MONEY),
    _field("created_at", T.TimestampType()),
])

POSTS = T.StructType([
    _field("post_id", T.LongType(), False),
    _field("received_at", T.TimestampType(), False),
    _field("body", T.StringType(), False),
])

# Stored table name -> schema, in the store's canonical order.
STORE = {
    "client_registry": CLIENTS,
    "product_catalog": PRODUCTS,
    "order_headers": ORDERS,
    "order_lines": LINES,
}

# Key columns of each stored table.
KEYS = {
    "client_registry": ["client_id"],
    "product_catalog": ["sku"],
    "order_headers": ["order_id"],
    "order_lines": ["order_id", "line_no"],
}
