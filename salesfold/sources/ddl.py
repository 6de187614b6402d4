"""Creating the stored tables and describing their fixed columns.

Loading refuses a missing table (:func:`require_table`); creating tables is a
separate, explicit step (:func:`create_missing_tables`) that never touches a
table that already exists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesfold import schemas
from salesfold.sources.store import path_exists, table_path

DESCRIBE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("data_type", T.StringType(), False),
    T.StructField("nullable", T.BooleanType(), False),
])


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return path_exists(spark, table_path(spark, root, name))


def require_table(spark: SparkSession, root: str, name: str) -> str:
    """The table's path; raises when the table does not exist."""
    if not table_exists(spark, root, name):
        raise FileNotFoundError(f"table {name} does not exist under {root}; create it first")
    return table_path(spark, root, name)


def create_missing_tables(spark: SparkSession, root: str) -> list[str]:
    """Create each missing stored table, empty, with its fixed schema; returns the created names."""
    created = []
    for name, schema in schemas.STORE.items():
        if not table_exists(spark, root, name):
            spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
            created.append(name)
    return created


def check_columns(spark: SparkSession, root: str) -> None:
    """Raise when an existing table lacks one of its fixed columns."""
    for name, schema in schemas.STORE.items():
        present = set(spark.read.parquet(require_table(spark, root, name)).columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, column_name, position, data_type, nullable`` of the tables under ``root``.

    Names, order and types are those of the stored files; Parquet does not keep
    which columns may be null, so that comes from the fixed schemas.
    """
    required = {(name, f.name) for name, schema in schemas.STORE.items() for f in schema.fields if not f.nullable}
    rows = [(name, f.name, i, f.dataType.simpleString(), (name, f.name) not in required)
            for name in schemas.STORE
            for i, f in enumerate(spark.read.parquet(require_table(spark, root, name)).schema.fields, start=1)]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)
