"""Running totals in a global rank order without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
Here Spark ranges the rows by rank instead and writes them with the number of
their range; each range is summed on its own, and the totals of the ranges before
it are added.  There is one total per range, so their window is small and so is
the table joined back.  Decimal sums are exact: results do not depend on the ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfold.sources.store import materialize


def ranked_running_sums(df: DataFrame, value_col: str, key_col: str, sums: dict[str, str],
                        ranges: int | None = None) -> DataFrame:
    """Add running sums ``out <- sum(src)`` over the rank (``value_col`` desc, ``key_col`` asc).

    ``key_col`` must be unique so the rank is total.  ``sums`` maps output column
    to source column.  ``ranges`` defaults to the session's shuffle partitions.
    """
    order = [F.col(value_col).desc(), F.col(key_col).asc()]
    ranged = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    ranged = materialize(ranged.withColumn("_range", F.spark_partition_id()), "ranked")
    totals = ranged.groupBy("_range").agg(*[F.sum(src).alias(out) for out, src in sums.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[
        F.coalesce(F.sum(out).over(before), F.lit(0)).alias(f"_off_{out}") for out in sums])
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    types = {out: ranged.select(F.sum(src)).schema[0].dataType for out, src in sums.items()}
    return ranged.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        *[(F.sum(src).over(inside) + F.col(f"_off_{out}")).cast(types[out]).alias(out) for out, src in sums.items()])
