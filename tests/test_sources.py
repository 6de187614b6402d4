"""JDBC, table creation, exports and report parameters."""

import dataclasses
import datetime as dt
import uuid

import golden
import pytest
from pyspark.sql import functions as F

from salesfold import jobs
from salesfold.plans.catalog import parse_params, run_report
from salesfold.sources import ddl
from salesfold.sources.export import export_report
from salesfold.sources.store import read_store

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
KEY_TEXT = {
    "client_registry": "client_id VARCHAR(50), client_name VARCHAR(50)",
    "product_catalog": "sku VARCHAR(50), product_name VARCHAR(50)",
    "order_headers": "order_id VARCHAR(50), client_id VARCHAR(50), price_type VARCHAR(50)",
    "order_lines": "order_id VARCHAR(50), sku VARCHAR(50)",
}


def test_create_missing_tables_and_describe(spark, tmp_path):
    root = str(tmp_path)
    golden.store(spark).orders.write.parquet(f"{root}/order_headers.parquet")
    with pytest.raises(FileNotFoundError):
        ddl.require_table(spark, root, "order_lines")
    assert ddl.create_missing_tables(spark, root) == ["client_registry", "product_catalog", "order_lines"]
    assert read_store(spark, root).orders.count() == 6
    desc = {(r.table_name, r.column_name): r for r in jobs.create_typed_tables(spark, root).collect()}
    assert len(desc) == 35
    assert desc[("order_lines", "qty")].data_type == "decimal(15,3)"
    other = str(tmp_path / "other")  # amounts stored as double are described as such
    golden.store(spark).orders.withColumn("total_sum", F.col("total_sum").cast("double")).write.parquet(
        f"{other}/order_headers.parquet")
    types = {r.column_name: r.data_type for r in jobs.create_typed_tables(spark, other).collect()
             if r.table_name == "order_headers"}
    assert types["total_sum"] == "double"
    assert not desc[("order_headers", "price_type")].nullable and desc[("order_headers", "status")].nullable


def test_report_parameters(spark, tmp_path):
    assert parse_params("abc_clients", {"period_days": "60", "date_from": None}) == {"period_days": 60}
    assert parse_params("inactive_clients", {"start_date": "year_start"}) == {"start_date": "year_start"}
    with pytest.raises(ValueError):
        parse_params("abc_clients", {"min_orders": "3"})
    with pytest.raises(ValueError):
        parse_params("abc_clients", {"date_from": "01.02.2024"})
    with pytest.raises(KeyError):
        parse_params("no_such_report", {})
    root = golden.write(spark, str(tmp_path / "store"))
    out = run_report(spark, root, "abc_clients",
                     {"as_of": "2024-03-31T12:00", "date_from": "2024-01-01", "date_to": "2024-03-31"})
    assert [r.client for r in out.collect()] == ["Alder", "Birch", "Cedar", "Dune"]
    ago = run_report(spark, root, "abc_clients", {"as_of": "2024-03-31T12:00", "date_from": "90", "date_to": "0"})
    assert ago.collect() == out.collect()
    dims = run_report(spark, root, "average_check", {"dim": "month"})
    assert dims.columns == ["month", "avg_check", "orders", "revenue"]


def test_export_labels_and_layout(spark, tmp_path):
    root = golden.write(spark, str(tmp_path / "store"))
    df = run_report(spark, root, "inactive_clients", {"as_of": "2024-03-31T12:00", "cutoff_days": "60"})
    path = export_report(df, str(tmp_path / "out"), "inactive_clients", dt.datetime(2024, 4, 1, 9, 5))
    assert path.endswith("inactive_clients/inactive_clients_20240401_0905")
    back = spark.read.option("header", True).csv(path)
    assert back.columns[:3] == ["Client", "Last purchase", "Last order amount"]
    assert [tuple(r) for r in back.collect()] == [("Birch", "2024-01-31", "50.00", "2", "150.00", "60")]
