"""Reading corpus tables and picking bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold.sources.store import table_path

#: A word, as a Java pattern: a run of anything but space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` under ``root``."""
    return spark.read.parquet(table_path(spark, root, name))


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of ``key`` as text, modulo ``folds``; null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def sample_per_class(rows: DataFrame, label: str, key: list[str], per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, the same ones on every run.

    A row is drawn by a hash of its ``key`` columns against its class's share, so
    nothing is shuffled.  Classes with fewer rows are taken whole.  The number of
    classes must be small: their sizes come to the driver.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if all(n <= per_class for n in sizes.values()):
        return rows
    scale = 1 << 30
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() if k is not None
                            for x in (k, min(scale, scale * per_class // n))])
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(scale)) < shares[F.col(label)])
