"""Document fingerprints by consistent weighted sampling, in Spark's own functions only.

Each of ``SAMPLES`` positions draws one of a text's terms: for a term of weight w
with r, c from Gamma(2, 1) and b uniform, all fixed by the term and the position,
t = floor(ln w / r + b), ln y = r (t - b), and the least ln c - ln y - r wins.
Two texts draw the same (term, t) with a chance equal to their generalised
Jaccard similarity: the sum of the smaller weights over that of the larger ones.
With 64 samples an estimated similarity s has a standard error of sqrt(s (1 - s) / 64), 0.06 at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesfold.llm.tables import SPACE

SAMPLES = 64
BUCKET_CHARS = 1_500_000
MOST_BUCKETS = 256 ** 2
STEPS = 1 << 21


def _uniform(bits: Column, nth: int) -> Column:
    """The ``nth`` 21 bits of a hash as a number between 0 and 1."""
    return (F.shiftrightunsigned(bits, 21 * nth).bitwiseAND(STEPS - 1) + F.lit(0.5)) / F.lit(float(STEPS))


def draw(term: Column, weight: Column, position: int) -> Column:
    """A term's entry in the race for ``position``: the least entry of a text names the winner.

    ``term`` is a 64-bit hash.  The race's value leads the entry's bits; its last 32
    tell the term and t, by which draws are compared.

    r splits into the exponentials r (1 - b) = -ln u and r b = -ln v with u, v uniform, which
    makes the value c u (u v)^t.  A weight of 1 has t = 0 and so needs one logarithm only.
    """
    bits = F.xxhash64(term.bitwiseXOR(position))
    u, v = _uniform(bits, 0), _uniform(F.xxhash64(bits), 0)
    value = -F.ln(_uniform(bits, 1) * _uniform(bits, 2)) * u
    t = F.floor((F.ln(weight) - F.ln(v)) / -F.ln(u * v))
    return F.when(weight == 1, _entry(value, term)).otherwise(
        _entry(value * F.pow(u * v, t), term.bitwiseXOR(F.shiftleft(t, 20))))


def _entry(value: Column, drawn: Column) -> Column:
    return F.shiftleft((value * (1 << 25)).cast("bigint"), 32).bitwiseOR(drawn.bitwiseAND(0xFFFFFFFF))


def sample_terms(terms: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``samples``, the draws of each text, from ``terms`` (keys, term, weight)."""
    drawn = terms.groupBy(*keys).agg(*[F.min(draw(F.col("term"), F.col("weight"), k)).alias(f"s{k}")
                                       for k in range(SAMPLES)])
    return drawn.select(*keys, F.array(*[F.col(f"s{k}").bitwiseAND(0xFFFFFFFF) for k in range(SAMPLES)])
                        .alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """The share of positions at which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(SAMPLES))


def _as_text(samples: Column) -> Column:
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def _place(cuts: list[int], value: Column) -> Column:
    """How many of the sorted ``cuts`` are not above ``value``, by a look at every nth and then at the n after it."""
    step = int(len(cuts) ** 0.5) + 1

    def reached(some: Column) -> Column:
        return F.size(F.filter(some, lambda c: c <= value))

    block = F.greatest(reached(F.lit(cuts[::step]).cast("array<bigint>")) - 1, F.lit(0)) * step
    return block + reached(F.slice(F.lit(cuts).cast("array<bigint>"), block + 1, F.lit(step)))


def with_next(docs: DataFrame) -> DataFrame:
    """``bucket, nth, doc_id, text, next_text`` of every document, and each bucket's successor as a guest.

    Documents are in the order of doc_id, then of a hash of their text; the first follows the
    last.  Ranges of ids are buckets; the first document of the next bucket joins each as a
    guest, so that no order over the whole table is needed.  There are at most ``MOST_BUCKETS``
    of them, whose borders and least documents pass through the driver.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = min(chars // BUCKET_CHARS + 1, MOST_BUCKETS)
    cuts = rows.agg(F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets)] or [0.5], 100_000)).first()[0]
    cuts = sorted(set(cuts or [])) if buckets > 1 else []
    bucket = _place(cuts, F.col("doc_id")) if cuts else F.lit(0)
    rows = rows.withColumn("bucket", F.when(F.col("doc_id").isNull(), -1).otherwise(bucket))
    # One row per bucket comes to the driver: its least document.
    heads = sorted(tuple(r) for r in rows.groupBy("bucket").agg(F.min(F.struct("doc_id", "tie")).alias("h"))
                   .select("bucket", "h.doc_id", "h.tie").collect())
    guests = [(before[0], head[1], head[2]) for before, head in zip(heads[-1:] + heads[:-1], heads)]
    hosts = F.broadcast(docs.sparkSession.createDataFrame(guests, "host int, id bigint, of bigint"))
    visiting = (rows.join(hosts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("of")))
                .select(F.col("host").alias("bucket"), "doc_id", "text", "tie", F.lit(True).alias("guest")))
    order = Window.partitionBy("bucket").orderBy("guest", "doc_id", "tie")
    return (rows.select("bucket", "doc_id", "text", "tie", F.lit(False).alias("guest")).unionByName(visiting)
            .repartition(buckets, "bucket")
            .select("bucket", F.row_number().over(order).alias("nth"), "guest", "doc_id", "text",
                    F.lead("text").over(order).alias("next_text")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and their likeness.

    The edited text has its last half, rounded down, replaced by as many characters from the
    start of the next document, or all that it has.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    Terms are words, weighted by how often a text has them; a null text counts as
    empty, and texts without a word share one fingerprint.  Repeated rows follow each other.
    """
    rows = with_next(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    # What describes the document goes along as part of its key, so that its text is shuffled once.
    about = ["bucket", "nth", "guest", "doc_id", "n_chars", "edited_hash"]
    rows = rows.withColumn("edited", edited).withColumns(
        {"n_chars": F.length("text").cast("bigint"), "edited_hash": F.unhex(F.sha2("edited", 256))})
    versions = rows.select(*about, F.posexplode(F.array("text", "edited")).alias("version", "text"))
    # A text without a word has the empty one.
    words = F.split(F.btrim("text", F.lit(" \t\n\v\f\r")), SPACE)
    terms = (versions.select(*about, "version", F.explode(words).alias("word"))
             .groupBy(*about, "version", F.xxhash64("word").alias("term")).agg(F.count("*").alias("weight")))
    drawn = sample_terms(terms, [*about, "version"])
    order = Window.partitionBy("bucket").orderBy("nth", "version")
    out = (drawn.withColumns({"changed": F.lead("samples").over(order), "following": F.lead("samples", 2).over(order)})
           .where((F.col("version") == 0) & ~F.col("guest"))
           .withColumnsRenamed({"samples": "own"}).withColumn("edited_sha256", F.lower(F.hex("edited_hash"))))
    return out.select("doc_id", "n_chars", "edited_sha256", _as_text(F.col("own")).alias("fingerprint"),
                      _as_text(F.col("changed")).alias("edited_fingerprint"),
                      likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                      likeness(F.col("own"), F.col("following")).alias("near_next"))
