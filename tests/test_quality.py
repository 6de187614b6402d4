"""Constraint checks on a deliberately broken copy of the golden store (rows made up for the test)."""

import duckdb
import golden
from pyspark.sql import functions as F

from salesfold.operators import quality
from salesfold.sources.store import Store, read_store, write_store


def test_check_constraints_finds_every_broken_row(spark, tmp_path):
    st = golden.store(spark)
    orders = (st.orders
              .unionByName(st.orders.where("order_id = 'o1'"))
              .unionByName(st.orders.where("order_id = 'o2'").withColumn("client_id", F.lit("ghost"))
                           .withColumn("order_id", F.lit("o9")))
              .unionByName(st.orders.where("order_id = 'o3'").withColumn("order_id", F.lit(None).cast("string"))
                           .withColumn("price_type", F.lit(None).cast("string"))))
    lines = st.lines.unionByName(st.lines.where("order_id = 'o1' AND line_no = 1")
                                 .withColumn("order_id", F.lit("zz")).withColumn("sku", F.lit("nosku")))
    dirty = Store(st.clients, st.products, orders, lines)
    got = sorted(map(tuple, quality.check_constraints(dirty.as_dict()).collect()), key=repr)
    assert got == sorted([
        ("order_headers", "duplicate_key", "o1"), ("order_headers", "not_null:order_id", None),
        ("order_headers", "not_null:price_type", None), ("order_headers", "orphan:client_registry", "o9"),
        ("order_lines", "orphan:order_headers", "zz/1"), ("order_lines", "orphan:product_catalog", "zz/1")],
        key=repr)
    root = str(tmp_path)
    write_store(dirty, root)
    con = duckdb.connect()
    for t in ["client_registry", "product_catalog", "order_headers", "order_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet/*.parquet'")
    assert got == sorted(con.execute(quality.CHECK_CONSTRAINTS_SQL).fetchall(), key=repr)


def test_clean_store_has_no_violations(spark):
    assert quality.check_constraints(golden.store(spark).as_dict()).count() == 0


def test_repeated_parents_and_rows_without_references(spark):
    st = golden.store(spark)
    null = F.lit(None).cast("string")
    lines = st.lines.withColumn("sku", F.when(F.col("line_no") == 2, null).otherwise(F.col("sku")))
    twice = Store(st.clients.unionByName(st.clients), st.products.unionByName(st.products.where("sku = 's1'")),
                  st.orders, lines.unionByName(lines.where("order_id = 'o2'")))
    assert sorted(map(tuple, quality.check_constraints(twice.as_dict()).collect())) == [
        *[("client_registry", "duplicate_key", c) for c, _ in golden.CLIENTS],
        ("order_lines", "duplicate_key", "o2/1"), ("order_lines", "not_null:sku", "o1/2"),
        ("product_catalog", "duplicate_key", "s1")]


def test_not_null_rules_skip_row_groups_without_nulls(spark, tmp_path):
    stored = read_store(spark, golden.write(spark, str(tmp_path))).as_dict()
    plan = quality.check_constraints(stored)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("PushedFilters: [Or(") == len(stored)
