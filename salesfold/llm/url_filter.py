"""URL filtering: policy rules by place, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfold.llm.tables import sample_per_class

FEATURES = ["url_length", "host_length", "host_labels", "path_depth", "digit_ratio",
            "host_entropy", "parameters", "suffix_urls", "suffix_length", "suffix_blocked"]

UNCLEAR_WEIGHT = 0.1


class Rule(NamedTuple):
    """Block or allow a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def with_place(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null url or one without ``://``."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def rule_of(rules: list[Rule], value: str) -> Column:
    """``value`` (a field of :class:`Rule`) of the longest rule that fits ``host`` and ``path``, else null."""
    fitting = []
    for r in sorted(rules, key=lambda r: (-len(r.text), r.text)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        fitting.append(F.when(fits, F.lit(getattr(r, value))))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def label_hosts(unwanted: list[str], ordinary: list[str]) -> Column:
    """1 where ``host`` has a pattern of ``unwanted``, else 0 where it has one of ``ordinary``, else null.

    A host with neither is unclear: to call it clean for sure would teach that unwanted sites of other names are clean.
    """
    return (F.when(F.regexp_like("host", F.lit("|".join(unwanted))), 1)
            .when(F.regexp_like("host", F.lit("|".join(ordinary))), 0))


def lexical_features(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES``; ``pages`` has url, host and path.

    A first label such as ``www`` or ``blog`` says how a site is served, not what it is, and is left out.
    """
    url = F.coalesce("url", F.lit(""))
    site = F.regexp_replace("host", r"^(www|m|blog)\.", "")
    letters = F.filter(F.split(site, ""), lambda c: c != "")
    size = F.greatest(F.length(site), F.lit(1))
    bits = F.aggregate(
        F.array_distinct(letters), F.lit(0.0),
        lambda sum, c: sum - (F.size(F.filter(letters, lambda x: x == c)) / size)
        * F.log2(F.size(F.filter(letters, lambda x: x == c)) / size))
    rows = pages.withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "url_length": F.length(url) - F.length("host") + F.length(site), "host_length": F.length(site),
        "host_labels": F.size(F.split(site, r"\.")),
        "path_depth": F.regexp_count("path", F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "host_entropy": bits,
        "parameters": F.regexp_count(url, F.lit("[?&][^&#]")),
    })
    rows = rows.join(suffixes, "suffix", "left")
    return rows.withColumns({"suffix_length": F.length("suffix"),
                             "suffix_urls": F.log1p(F.coalesce("suffix_urls", F.lit(0))),
                             "suffix_blocked": F.coalesce("suffix_blocked", F.lit(0.0))})


def suffix_statistics(pages: DataFrame, blocked: Column) -> DataFrame:
    """Per last label of the host: its number of urls and the smoothed share of the labelled ones that is blocked."""
    return (pages.groupBy(F.substring_index("host", ".", -1).alias("suffix"))
            .agg(F.count("*").alias("suffix_urls"),
                 ((F.coalesce(F.sum(blocked.cast("int")), F.lit(0)) + 1) / (F.count(blocked) + 20)).alias("suffix_blocked")))


def train(labelled: DataFrame, suffixes: DataFrame, per_class: int = 10000) -> PipelineModel | None:
    """Boosted trees from ``labelled`` (url, host, path, blocked 0/1 or null); None if only one label occurs.

    Most urls without a label are ordinary: each teaches so with a weight of ``UNCLEAR_WEIGHT``, so that
    unwanted ones among them do not outweigh labelled ones like them.  Where unwanted urls are in the majority,
    those without a label teach nothing: boosting would learn even light ones as exceptions.
    At most about ``per_class`` urls of each label, and without one, are used, drawn by a hash of the url.
    """
    kinds = labelled.withColumn("kind", F.coalesce("blocked", F.lit(-1)))
    rows = sample_per_class(kinds, "kind", ["url"], per_class)
    if rows.where("kind >= 0").select("kind").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(lexical_features(rows, suffixes))
    regions = DecisionTreeClassifier(maxDepth=4, seed=7, featuresCol="features", labelCol="kind", leafCol="region",
                                     minWeightFractionPerNode=0.02).fit(rows.where("kind >= 0"))
    unwanted = (regions.transform(assembler.transform(lexical_features(kinds, suffixes))).groupBy("region")
                .agg(F.count_if(F.col("kind") == 1).alias("unwanted"), F.count("*").alias("urls"))
                .where("2 * unwanted > urls").collect())  # at most 16 regions
    rows = regions.transform(rows).where((F.col("kind") >= 0) | ~F.col("region").isin([r.region for r in unwanted]))
    rows = rows.select(*FEATURES, (F.col("kind") == 1).cast("double").alias("label"),
                       F.when(F.col("kind") < 0, UNCLEAR_WEIGHT).otherwise(1.0).alias("weight"))
    trees = GBTClassifier(maxDepth=4, maxIter=20, stepSize=0.2, seed=7, featuresCol="features", labelCol="label",
                          weightCol="weight", minWeightFractionPerNode=0.02)
    return Pipeline(stages=[assembler, trees]).fit(rows)


def judge_urls(pages: DataFrame, rules: list[Rule], model: PipelineModel | None, suffixes: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` (page_id, url).

    The longest rule that fits decides, else the trees.  Without a model, and for urls without a
    host, what no rule covers is allowed.  Repeated rows are each judged.
    """
    rows = with_place(pages.select("page_id", "url")).withColumns(
        {"rule": rule_of(rules, "text"), "decided": rule_of(rules, "verdict")})
    if model is None:
        guess = F.lit("allow")
    else:
        rows = model.transform(lexical_features(rows, suffixes))
        guess = F.when((F.col("prediction") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("decided", guess).alias("verdict"))
