"""Mixing sources to target weights: capped water-filling, then seeded repetition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesfold.llm.tables import WORD

CELLS = 4096


def water_fill(sizes: list[int], weights: list[float], total: float, max_epochs: float) -> list[float]:
    """Share ``total`` by weight, no source above ``max_epochs`` times its size.

    Sources over their limit are clamped to it and their excess is shared among
    the rest by weight, until none is above.  If all are clamped, less than
    ``total`` is handed out.
    """
    targets = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > max_epochs * sizes[i]}
        if not full:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
            left -= targets[i]
        free -= full
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with the columns ``size``, ``source_size``, ``target`` and ``taken``.

    Sizes are words; a null text has none.  Sources in code-point order, null
    last, get ``weights`` in turn and share ``share`` times all words.  Every
    document is taken as often as its source's target holds the source whole.
    The rest is drawn in the order of a seeded hash until the target is met, so
    the last document drawn may be taken in part and a source's ``taken`` adds up
    to its target.  Exact copies of a row that falls on this border share what is left.
    Reruns draw the same.  Columns of ``docs`` with these names are replaced.

    One row per source comes to the driver.
    """
    spark = docs.sparkSession
    rows = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"),
        "_draw": F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1),
    })
    cell = F.shiftright("_draw", 63 - 12)
    cells = rows.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("size"))
    by_cell = Window.partitionBy("source").orderBy("cell")
    cells = cells.withColumn("before", F.sum("size").over(by_cell) - F.col("size")).persist()
    try:
        sizes = {r.source: r.n for r in cells.groupBy("source").agg(F.sum("size").alias("n")).collect()}
        names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
        targets = water_fill([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))],
                             share * sum(sizes.values()), max_epochs)
        plan = []
        for s, target in zip(names, targets):
            whole = int(target // sizes[s]) if sizes[s] else 0
            plan.append((s, sizes[s], target, whole, round(target) - whole * sizes[s]))
        sources = _small(spark, plan, "_source string, source_size bigint, target double, _whole bigint, _extra bigint")
        # The cell of hashes in which a source's target is met, then the hash itself.
        same = F.col("source").eqNullSafe(F.col("_source"))
        edge = (cells.join(sources, same)
                .where("_extra > before and _extra <= before + size")
                .select("_source", F.col("cell").alias("_cell"), "before", "_extra").collect())
    finally:
        cells.unpersist()
    near = _small(spark, [tuple(r) for r in edge], "_source string, _cell bigint, _before bigint, _extra bigint")
    drawn = (rows.join(near, same & (cell == F.col("_cell")))
             .groupBy("_source", "_draw", "_before", "_extra").agg(F.sum("size").alias("n"), F.count("*").alias("rows")))
    by_draw = Window.partitionBy("_source").orderBy("_draw")
    met = (drawn.withColumn("before", F.col("_before") + F.sum("n").over(by_draw) - F.col("n"))
           .where("_extra > before and _extra <= before + n")
           .selectExpr("_source", "_draw", "(_extra - before) div rows").collect())
    border = {r[0]: (r[1], r[2]) for r in met}
    plan = [(*p, *border.get(p[0], (0, 0))) for p in plan]
    sources = _small(spark, plan, "_source string, source_size bigint, target double, _whole bigint, "
                                  "_extra bigint, _border bigint, _part bigint")
    part = (F.when(F.col("_draw") < F.col("_border"), F.col("size"))
            .when(F.col("_draw") == F.col("_border"), F.least("size", "_part")).otherwise(0))
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    return (rows.drop("source_size", "target", "taken").join(sources, same)
            .withColumn("taken", F.col("_whole") * F.col("size") + part)
            .select(*kept, "size", "source_size", "target", "taken"))


def _small(spark, rows: list[tuple], schema: str) -> DataFrame:
    """Rows that the driver already holds, one per source, as a table to broadcast."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def repeat_documents(mix: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document of :func:`mix_sources` as often as it is taken.

    A document taken in part, one per source at most but for its copies, is taken whole if that is at least half
    of it, else not at all: texts are never cut.  Documents without words hold nothing to take and go.
    """
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    return (mix.where("taken > 0").withColumn("_n", F.explode(F.array_repeat(F.lit(0), times))).select(*columns))
