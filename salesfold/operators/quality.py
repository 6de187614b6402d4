"""Data-quality jobs over the stored tables.

* :func:`check_constraints` lists every row that breaks a key, NOT NULL or
  foreign-key rule of the store.
* :func:`namesake_clients`, :func:`product_name_variants` and
  :func:`order_total_mismatch` find the dirt that makes name-based reports merge
  or split rows, or makes client and product revenue disagree.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import and_, or_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesfold import schemas
from salesfold.sources.store import Store, materialize


def _row_key(table: str) -> F.Column:
    keys = schemas.KEYS[table]
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    # concat is NULL when any part is NULL
    return F.concat(*[F.col(k).cast("string") if i == 0 else F.concat(F.lit("/"), F.col(k).cast("string"))
                      for i, k in enumerate(keys)])


def _violations(df: DataFrame, table: str, rule: str, cond: F.Column) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 _row_key(table).alias("row_key"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rule, row_key`` for every violation; clean tables give no rows.

    Rules: ``not_null:<column>`` per row; ``duplicate_key`` once per repeated
    non-null key; ``orphan:<parent>`` for a non-null reference the parent table
    lacks.  All NOT NULL rules of a table are checked in one pass (an array of
    the broken rules per row, exploded).  Its filter only asks for nulls, so
    Parquet skips every row group that has none.
    """
    parts = []
    for table, schema in schemas.STORE.items():
        required = [f.name for f in schema.fields if not f.nullable]
        broken = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required]),
                          lambda r: r.isNotNull())
        parts.append(tables[table].where(reduce(or_, [F.col(c).isNull() for c in required]))
                     .select(F.lit(table).alias("table_name"), F.explode(broken).alias("rule"),
                             _row_key(table).alias("row_key")))
    lines, keys = tables["order_lines"], schemas.KEYS["order_lines"]
    repeated = (lines.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
                .groupBy(*keys).count().where(F.col("count") > 1))
    parts.append(_violations(repeated, "order_lines", "duplicate_key", F.lit(True)))
    for child, ref, parent in (("order_headers", "client_id", "client_registry"),
                               ("order_lines", "order_id", "order_headers"),
                               ("order_lines", "sku", "product_catalog")):
        parts += _key_violations(tables, child, ref, parent)
    return reduce(DataFrame.unionByName, parts)


def _key_violations(tables: dict[str, DataFrame], child: str, ref: str, parent: str) -> list[DataFrame]:
    """Repeated keys of ``parent``, and rows of ``child`` whose ``ref`` it lacks.

    Both follow from how often the parent holds each key that either table names, so
    one count serves both, and a key that very many rows share is looked up once.  The
    keys at fault are written first: Spark then knows how few they are, and does not
    shuffle ``child`` to find their rows.
    """
    (key,) = schemas.KEYS[parent]
    named = (tables[parent].select(F.col(key).alias("_key"), F.lit(1).alias("_held"))
             .unionByName(tables[child].select(F.col(ref).alias("_key"), F.lit(0).alias("_held"))))
    faults = materialize(named.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.sum("_held").alias("_held"))
                         .where(F.col("_held") != 1), "key-faults")
    repeated = faults.where(F.col("_held") > 1).select(F.col("_key").alias(key))
    missing = faults.where(F.col("_held") == 0).select(F.col("_key").alias(ref))
    return [_violations(repeated, parent, "duplicate_key", F.lit(True)),
            _violations(tables[child].join(missing, ref, "left_semi"), child, f"orphan:{parent}", F.lit(True))]


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Unicode NFC form, trimmed, white-space runs made one space, lower-cased."""
    return names.map(lambda s: None if s is None else
                     " ".join(unicodedata.normalize("NFC", s).split()).lower())


def namesake_clients(store: Store) -> DataFrame:
    """``name_key, client_ids, spellings, orders`` for name keys held by two or more client ids."""
    keyed = store.clients.select("client_id", "client_name", name_key("client_name").alias("name_key"))
    groups = (keyed.groupBy("name_key")
              .agg(F.count_distinct("client_id").alias("client_ids"),
                   F.count_distinct("client_name").alias("spellings"))
              .where(F.col("client_ids") >= 2))
    per_client = store.orders.groupBy("client_id").agg(F.count("*").alias("n"))
    owners = keyed.select("client_id", "name_key").distinct().join(
        groups.select("name_key"), "name_key", "left_semi")
    orders = (owners.join(per_client, "client_id", "inner")
              .groupBy("name_key").agg(F.sum("n").alias("orders")))
    return (groups.join(orders, "name_key", "left")
            .select("name_key", "client_ids", "spellings",
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")))


def product_name_variants(store: Store) -> DataFrame:
    """``sku, catalogue_name, line_names, lines_differing, lines_without_name`` for SKUs
    whose lines carry several names or one other than the catalogue's.

    Lines are first counted per (sku, name) — a hot SKU shrinks to a handful of
    rows per map task — and only then joined to the catalogue.
    """
    per_name = store.lines.groupBy("sku", "product_name").agg(F.count("*").alias("n"))
    catalogue = store.products.groupBy("sku").agg(F.min("product_name").alias("catalogue_name"))
    j = per_name.join(catalogue, "sku", "left")
    named = F.col("product_name").isNotNull()
    differs = named & ~F.col("product_name").eqNullSafe(F.col("catalogue_name"))
    out = j.groupBy("sku").agg(
        F.first("catalogue_name", ignorenulls=True).alias("catalogue_name"),
        F.count(F.when(named, F.col("product_name"))).alias("line_names"),
        F.coalesce(F.sum(F.when(differs, F.col("n"))), F.lit(0)).cast("bigint").alias("lines_differing"),
        F.coalesce(F.sum(F.when(~named, F.col("n"))), F.lit(0)).cast("bigint").alias("lines_without_name"))
    return out.where((F.col("line_names") >= 2) | (F.col("lines_differing") > 0))


def order_total_mismatch(store: Store) -> DataFrame:
    """Orders whose ``total_sum`` differs from the sum of their line totals."""
    per_order = store.lines.groupBy("order_id").agg(
        F.sum("total").alias("lines_total"), F.count("*").alias("line_count"))
    j = store.orders.select("order_id", "date", "total_sum").join(per_order, "order_id", "inner")
    return (j.withColumn("difference", F.col("total_sum") - F.col("lines_total"))
            .where(F.col("difference") != 0)
            .select("order_id", "date", "total_sum", "lines_total", "line_count", "difference"))


def _not_null_sql() -> str:
    parts = []
    for table, schema in schemas.STORE.items():
        key = _key_sql(table)
        for f in schema.fields:
            if not f.nullable:
                parts.append(f"SELECT '{table}' AS table_name, 'not_null:{f.name}' AS rule, {key} AS row_key "
                             f"FROM {table} WHERE {f.name} IS NULL")
        keys = schemas.KEYS[table]
        nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(f"SELECT '{table}', 'duplicate_key', {key} FROM {table} WHERE {nn} "
                     f"GROUP BY {', '.join(keys)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _key_sql(table: str) -> str:
    keys = schemas.KEYS[table]
    return " || '/' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)


# Reference SQL (DuckDB).
CHECK_CONSTRAINTS_SQL = _not_null_sql() + """
UNION ALL
SELECT 'order_headers', 'orphan:client_registry', order_id FROM order_headers o
WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_registry c WHERE c.client_id = o.client_id)
UNION ALL
SELECT 'order_lines', 'orphan:order_headers', order_id || '/' || CAST(line_no AS VARCHAR) FROM order_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'order_lines', 'orphan:product_catalog', order_id || '/' || CAST(line_no AS VARCHAR) FROM order_lines l
WHERE sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.sku = l.sku)
"""
NAMESAKE_CLIENTS_SQL = r"""
WITH k AS (SELECT client_id, client_name,
                  lower(regexp_replace(trim(nfc_normalize(client_name)), '\s+', ' ', 'g')) AS name_key
           FROM client_registry),
g AS (SELECT name_key, count(DISTINCT client_id) AS client_ids, count(DISTINCT client_name) AS spellings
      FROM k GROUP BY name_key HAVING count(DISTINCT client_id) >= 2),
o AS (SELECT kk.name_key, count(*) AS orders
      FROM (SELECT DISTINCT client_id, name_key FROM k) kk JOIN order_headers h ON h.client_id = kk.client_id
      GROUP BY kk.name_key)
SELECT g.name_key, g.client_ids, g.spellings, coalesce(o.orders, 0) AS orders
FROM g LEFT JOIN o ON g.name_key = o.name_key
"""
PRODUCT_NAME_VARIANTS_SQL = """
WITH c AS (SELECT sku, min(product_name) AS catalogue_name FROM product_catalog GROUP BY sku),
j AS (SELECT l.sku, l.product_name, c.catalogue_name FROM order_lines l LEFT JOIN c ON l.sku = c.sku)
SELECT sku, min(catalogue_name) AS catalogue_name,
       count(DISTINCT product_name) AS line_names,
       count(*) FILTER (WHERE product_name IS NOT NULL AND product_name IS DISTINCT FROM catalogue_name) AS lines_differing,
       count(*) FILTER (WHERE product_name IS NULL) AS lines_without_name
FROM j GROUP BY sku
HAVING count(DISTINCT product_name) >= 2
    OR count(*) FILTER (WHERE product_name IS NOT NULL AND product_name IS DISTINCT FROM catalogue_name) > 0
"""
ORDER_TOTAL_MISMATCH_SQL = """
SELECT o.order_id, o.date, o.total_sum, l.lines_total, l.line_count,
       CAST(o.total_sum - l.lines_total AS DECIMAL(25,2)) AS difference
FROM order_headers o
JOIN (SELECT order_id, CAST(sum(total) AS DECIMAL(24,2)) AS lines_total, count(*) AS line_count
      FROM order_lines GROUP BY order_id) l ON o.order_id = l.order_id
WHERE o.total_sum <> l.lines_total
"""
