"""Sales summaries by client id, SKU and day, products in decline, and random order samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.functions import sqltext
from salesfold.functions.periods import DayRange
from salesfold.operators.views import line_view
from salesfold.sources.store import Store


def total_sales_by_client(store: Store) -> DataFrame:
    """Lifetime revenue per client **id**: ``client_name, total_sales``, highest first."""
    per_client = store.orders.groupBy("client_id").agg(F.sum("total_sum").alias("total_sales"))
    return (store.clients.select("client_id", "client_name")
            .join(per_client, "client_id", "inner")
            .orderBy(F.col("total_sales").desc(), F.col("client_name"), F.col("client_id"))
            .select("client_name", "total_sales"))


def top_selling_products(store: Store) -> DataFrame:
    """Quantity per **SKU** with its catalogue name: ``product_name, total_quantity``, highest first."""
    per_sku = store.lines.groupBy("sku").agg(F.sum("qty").alias("total_quantity"))
    return (store.products.select("sku", "product_name")
            .join(per_sku, "sku", "inner")
            .orderBy(F.col("total_quantity").desc(), F.col("product_name"), F.col("sku"))
            .select("product_name", "total_quantity"))


def daily_sales(orders: DataFrame, period: DayRange) -> DataFrame:
    """``date, order_count, daily_total`` per day with orders in ``period``, by date."""
    return (orders.where(period.test("date"))
            .groupBy("date")
            .agg(F.count("*").alias("order_count"), F.sum("total_sum").alias("daily_total"))
            .orderBy("date"))


def declined_goods(store: Store, period: DayRange) -> DataFrame:
    """Items that earned less in ``period`` than in as many days directly before it.

    ``item, previous_revenue, revenue, change``.  Both periods are summed in one
    pass, so items no longer sold at all are included.
    """
    before = DayRange(period.start - (period.stop - period.start), period.start)

    def revenue_in(days: DayRange) -> F.Column:
        return F.coalesce(F.sum(F.when(days.test("date"), F.col("line_total"))), F.lit(0)).cast("decimal(24,2)")

    return (line_view(store, DayRange(before.start, period.stop)).groupBy("item")
            .agg(revenue_in(before).alias("previous_revenue"), revenue_in(period).alias("revenue"))
            .where("revenue < previous_revenue")
            .withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(25,2)")))


def sample_key(seed) -> F.Column:
    """A pseudo-random rank per order: ``md5('<seed>:<order_id>')``.

    Every order can be drawn under some seed, the draw is without replacement,
    and the same seed draws the same orders on any cluster layout.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("order_id")))


def sampled_order_ids(store: Store, since: DayRange, n: int = 10, seed=0) -> list[str]:
    """Ids of ``min(n, eligible)`` random distinct orders dated in ``since``.

    Ids are de-duplicated by Spark, then taken as a top-k: each task keeps its
    ``n`` best candidates, and only ``n`` ids come to the driver.
    """
    ids = store.orders.where(since.test("date")).select("order_id").distinct()
    return [r.order_id for r in ids.orderBy(sample_key(seed), F.col("order_id")).limit(max(0, int(n))).collect()]


def sample_orders(store: Store, since: DayRange, n: int = 10, seed=0) -> DataFrame:
    """``order_id, date`` of ``min(n, eligible)`` random distinct orders dated in ``since``."""
    ids = sampled_order_ids(store, since, n, seed)
    return (store.orders.where(F.col("order_id").isin(ids) & since.test("date"))
            .groupBy("order_id").agg(F.min("date").alias("date")))


def sample_orders_with_lines(store: Store, since: DayRange, n: int = 10, seed=0) -> DataFrame:
    """The sampled orders with all their lines, by order then line.

    The sample holds at most ``n`` ids; they are pushed into both scans as an
    ``IN`` filter, so only row groups that may hold them are read.
    """
    ids = sampled_order_ids(store, since, n, seed)
    orders = store.orders.where(F.col("order_id").isin(ids)).select(
        "order_id", "client_id", "date", "total_sum", "price_type", "status",
        F.col("created_at").alias("sale_created_at"), F.col("updated_at").alias("sale_updated_at"))
    lines = store.lines.where(F.col("order_id").isin(ids)).select(
        "order_id", "line_no", "sku", "product_name", "qty",
        F.col("price").alias("item_price"), F.col("total").alias("item_total"),
        F.col("created_at").alias("item_created_at"), F.col("vat").alias("item_vat"),
        F.col("selfcost").alias("item_selfcost"))
    return orders.join(lines, "order_id", "left").orderBy("order_id", "line_no")


# Reference SQL (DuckDB).  Defaults: daily sales over the 90 days before midnight
# after the latest stored order date; samples among orders of the latest 365 days.
TOTAL_SALES_BY_CLIENT_SQL = """
SELECT c.client_name, CAST(sum(o.total_sum) AS DECIMAL(24,2)) AS total_sales
FROM client_registry c JOIN order_headers o ON c.client_id = o.client_id
GROUP BY c.client_id, c.client_name ORDER BY total_sales DESC
"""
TOP_SELLING_PRODUCTS_SQL = """
SELECT p.product_name, CAST(sum(l.qty) AS DECIMAL(25,3)) AS total_quantity
FROM product_catalog p JOIN order_lines l ON p.sku = l.sku
GROUP BY p.sku, p.product_name ORDER BY total_quantity DESC
"""
DAILY_SALES_SQL = f"""
SELECT date, count(*) AS order_count, CAST(sum(total_sum) AS DECIMAL(24,2)) AS daily_total
FROM order_headers WHERE date >= {sqltext.TODAY} - 90 AND date < {sqltext.TODAY}
GROUP BY date ORDER BY date
"""
_SAMPLE_IDS = f"""
SELECT DISTINCT order_id FROM (
  SELECT order_id FROM order_headers WHERE date >= {sqltext.TODAY} - 365
  ORDER BY md5('0:' || order_id), order_id LIMIT 10)
"""
SAMPLE_ORDERS_SQL = f"""
SELECT order_id, min(date) AS date FROM order_headers
WHERE order_id IN ({_SAMPLE_IDS}) GROUP BY order_id
"""
SAMPLE_ORDERS_WITH_LINES_SQL = f"""
SELECT o.order_id, o.client_id, o.date, o.total_sum, o.price_type, o.status,
       o.created_at AS sale_created_at, o.updated_at AS sale_updated_at,
       l.line_no, l.sku, l.product_name, l.qty, l.price AS item_price, l.total AS item_total,
       l.created_at AS item_created_at, l.vat AS item_vat, l.selfcost AS item_selfcost
FROM (SELECT * FROM order_headers WHERE order_id IN ({_SAMPLE_IDS})) o
LEFT JOIN order_lines l ON o.order_id = l.order_id
ORDER BY o.order_id, l.line_no
"""
DECLINED_GOODS_SQL = f"""
SELECT *, CAST(revenue - previous_revenue AS DECIMAL(25,2)) AS change
FROM (SELECT item,
             CAST(coalesce(sum(line_total) FILTER (WHERE date < {sqltext.TODAY} - 30), 0) AS DECIMAL(24,2)) AS previous_revenue,
             CAST(coalesce(sum(line_total) FILTER (WHERE date >= {sqltext.TODAY} - 30), 0) AS DECIMAL(24,2)) AS revenue
      FROM ({sqltext.LINE_VIEW}) WHERE date >= {sqltext.TODAY} - 60 AND date < {sqltext.TODAY} GROUP BY item)
WHERE revenue < previous_revenue
"""
