"""Reading and writing the four stored tables and the raw change feed."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold import schemas


@dataclass(frozen=True)
class Store:
    """The four stored tables as DataFrames."""

    clients: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "client_registry": self.clients,
            "product_catalog": self.products,
            "order_headers": self.orders,
            "order_lines": self.lines,
        }


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in order.

    Casting keeps whatever nulls the data holds; the schema's nullability is
    checked by :mod:`salesfold.operators.quality`, not by failing a read.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>.parquet``, or ``<root>/<name>`` when only that exists."""
    path = os.path.join(root, f"{name}.parquet")
    bare = os.path.join(root, name)
    if not path_exists(spark, path) and path_exists(spark, bare):
        return bare
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema.

    Giving the schema skips Parquet footer inference (a Spark job per read) and
    reads only the declared columns.
    """
    schema = schemas.STORE[name]
    return conform(spark.read.schema(schema).parquet(table_path(spark, root, name)), schema)


def read_store(spark: SparkSession, root: str) -> Store:
    """Read the four stored tables under ``root``."""
    return Store(
        clients=read_table(spark, root, "client_registry"),
        products=read_table(spark, root, "product_catalog"),
        orders=read_table(spark, root, "order_headers"),
        lines=read_table(spark, root, "order_lines"),
    )


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw change feed ``order_posts`` (post_id, received_at, body)."""
    return conform(spark.read.schema(schemas.POSTS).parquet(table_path(spark, root, "order_posts")),
                   schemas.POSTS)


# Sort order within each written file: Parquet keeps min/max per row group, so
# reports filtering on order dates and lookups of a few orders skip most groups.
CLUSTER_BY = {
    "order_headers": ["date", "order_id"],
    "order_lines": ["order_id", "line_no"],
}


def write_store(store: Store, out_dir: str) -> None:
    """Write the four tables as Parquet folders ``<out_dir>/<table>.parquet``."""
    for name, df in store.as_dict().items():
        out = conform(df, schemas.STORE[name])
        if name in CLUSTER_BY:
            out = out.sortWithinPartitions(*CLUSTER_BY[name])
        out.write.parquet(os.path.join(out_dir, f"{name}.parquet"))


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the cluster's shared checkpoint directory.

    The checkpoint directory is the one place every executor can read and write;
    it is taken from the session and never invented here.
    """
    base = shared_dir(spark)
    return os.path.join(base.rstrip("/"), f"salesfold-{label}-{uuid.uuid4().hex[:12]}")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a fresh temporary folder of its own.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "no shared checkpoint directory: set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="salesfold-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: later plans start from a plain scan, the input is
    computed once, and a lost executor re-reads the written files instead of
    recomputing the input.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
