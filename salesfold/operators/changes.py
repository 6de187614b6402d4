"""Validating and typing the change feed.

A post is applied only when every record in it passes the ingest rules; one bad
record rejects the whole post and nothing of it is written.  The rules, checked
per record:

* the body is a non-empty JSON array;
* a record has the keys ``id, client, date, total_sum, price_type, confirmed,
  items``; ``confirmed`` is a JSON boolean and ``items`` an array;
* a confirmed record has at least one line; every line has the keys ``id, name,
  pcs, price, sum, VAT, selfcost``; ``id, client, date, total_sum, price_type``
  and each line's ``id, pcs, price, sum`` are present, not null and castable
  (dates are ``YYYY-MM-DD``, optionally followed by ``T`` and a time; numbers
  may come as numeric text);
* a line may omit its product name (``null``) only for a SKU the catalogue
  already knows, that an earlier accepted post registered, or that another line
  of the same post names.

The last rule chains posts together: whether post *p* is accepted can depend on
an earlier post that registered the SKU.  :class:`ChangeFeed` settles it with a
short fixed-point loop over post-level data (see :meth:`ChangeFeed.status`).

Keys: the order key is the record's ``order_id`` when present and not null,
else its ``id``; the client key is ``client_id``, or the client's name when
``client_id`` is missing or null.  Text is kept exactly as sent.
"""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfold.sources import posts as raw
from salesfold.sources.store import materialize

RECORD_KEYS = ("id", "client", "date", "total_sum", "price_type", "confirmed", "items")
LINE_KEYS = ("id", "name", "pcs", "price", "sum", "VAT", "selfcost")
# A date is YYYY-MM-DD, optionally followed by T and a time of day.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
MONEY = "decimal(14,2)"
QUANTITY = "decimal(15,3)"


def _node(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _has(v: Column, key: str) -> Column:
    # a missing key is SQL NULL; a JSON null is a variant null
    return _node(v, key).isNotNull()


def _is_kind(v: Column, key: str, kinds: str) -> Column:
    return F.schema_of_variant(_node(v, key)).rlike(f"^({kinds})")


def _text(v: Column, key: str) -> Column:
    """A scalar as text; NULL for an object or an array."""
    return F.when(~_is_kind(v, key, "OBJECT|ARRAY"), F.try_variant_get(v, f"$.{key}", "string"))


def _number(v: Column, key: str, dtype: str) -> Column:
    """A JSON number, or text that holds one; NULL for any other kind."""
    return F.when(~_is_kind(v, key, "OBJECT|ARRAY|BOOLEAN"), F.try_variant_get(v, f"$.{key}", dtype))


def _day(v: Column, key: str, date_format: str | None = None) -> Column:
    """A date as ISO text, or in ``date_format`` only, such as ``DD.MM.YYYY``."""
    t = _text(v, key)
    if date_format is None:
        return F.when(t.rlike(DATE_TEXT), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    parts = re.split("(YYYY|MM|DD)", date_format)
    if sorted(parts[1::2]) != ["DD", "MM", "YYYY"]:
        raise ValueError(f"a date format has DD, MM and YYYY once each: {date_format!r}")
    pattern = "^" + "".join(rf"(\d{{{len(x)}}})" if i % 2 else re.sub(r"(\W)", r"\\\1", x) for i, x in enumerate(parts)) + r"\z"
    iso = [F.regexp_extract(t, pattern, parts[1::2].index(x) + 1) for x in ("YYYY", "MM", "DD")]
    return F.try_to_date(F.concat_ws("-", *iso), "yyyy-MM-dd")


def _first_missing(v: Column, keys) -> Column:
    return F.coalesce(*[F.when(~_has(v, k), F.lit(k)) for k in keys])


def _line_problem(x: Column) -> Column:
    missing = _first_missing(x, LINE_KEYS)
    return (F.when(missing.isNotNull(), F.concat(F.lit("line lacks key "), missing))
            .when(_text(x, "id").isNull(), F.lit("line id is null or not text"))
            .when(_number(x, "pcs", QUANTITY).isNull(), F.lit("line pcs is null or not a number"))
            .when(_number(x, "price", MONEY).isNull(), F.lit("line price is null or not a number"))
            .when(_number(x, "sum", MONEY).isNull(), F.lit("line sum is null or not a number")))


def type_records(records: DataFrame, date_format: str | None = None) -> DataFrame:
    """Typed columns and the first broken rule (``problem``, NULL if none) per record.

    ``date_format`` replaces the ISO format of dates, see :class:`ChangeFeed`.
    """
    rec = F.col("rec")
    confirmed_is_bool = F.coalesce(F.schema_of_variant(_node(rec, "confirmed")) == "BOOLEAN", F.lit(False))
    confirmed = F.when(confirmed_is_bool, F.try_variant_get(rec, "$.confirmed", "boolean"))
    items = F.try_variant_get(rec, "$.items", "array<variant>")
    order_key = F.coalesce(_text(rec, "order_id"), _text(rec, "id"))
    client_key = F.coalesce(_text(rec, "client_id"), _text(rec, "client"))
    keep = [c for c in ("body_status",) if c in records.columns]
    typed = records.select(
        "post_id", "received_at", *keep, F.col("pos").cast("int").alias("pos"), "rec",
        _first_missing(rec, RECORD_KEYS).alias("_missing"),
        confirmed_is_bool.alias("_bool"), confirmed.alias("confirmed"), items.alias("items"),
        _text(rec, "id").alias("_id"), order_key.alias("order_id"), client_key.alias("client_id"),
        _text(rec, "client").alias("client"), _day(rec, "date", date_format).alias("date"),
        _number(rec, "total_sum", MONEY).alias("total_sum"), _text(rec, "price_type").alias("price_type"))
    line_problem = F.try_element_at(
        F.filter(F.transform("items", _line_problem), lambda p: p.isNotNull()), F.lit(1))
    conf = F.col("confirmed")
    problem = (F.when(F.col("_missing").isNotNull(), F.concat(F.lit("record lacks key "), F.col("_missing")))
               .when(~F.col("_bool"), F.lit("confirmed is not a JSON boolean"))
               .when(F.col("items").isNull(), F.lit("items is not an array"))
               .when(conf & (F.size("items") == 0), F.lit("confirmed order has no lines"))
               .when(conf & F.col("_id").isNull(), F.lit("id is null or not text"))
               .when(conf & F.col("client").isNull(), F.lit("client is null or not text"))
               .when(conf & F.col("date").isNull(), F.lit(f"date is null or not {date_format or 'YYYY-MM-DD'}"))
               .when(conf & F.col("total_sum").isNull(), F.lit("total_sum is null or not a number"))
               .when(conf & F.col("price_type").isNull(), F.lit("price_type is null or not text"))
               .when(conf, line_problem))
    return typed.withColumn("problem", problem).drop("_missing", "_bool", "_id")


def type_lines(records: DataFrame) -> DataFrame:
    """One typed row per line of each confirmed record that has an ``items`` array."""
    lines = (records.where(F.col("confirmed") & F.col("items").isNotNull())
             .select("post_id", "received_at", "pos", "order_id",
                     F.posexplode("items").alias("_i", "x")))
    x = F.col("x")
    return lines.select(
        "post_id", "received_at", "pos", "order_id",
        (F.col("_i") + 1).cast("int").alias("line_no"),
        _text(x, "id").alias("sku"), _text(x, "name").alias("product_name"),
        F.is_variant_null(_node(x, "name")).alias("name_is_null"),
        _number(x, "pcs", QUANTITY).alias("qty"), _number(x, "price", MONEY).alias("price"),
        _number(x, "sum", MONEY).alias("total"), _number(x, "VAT", MONEY).alias("vat"),
        _number(x, "selfcost", MONEY).alias("selfcost"))


def post_rank(received_at: str = "received_at", post_id: str = "post_id") -> Column:
    """Arrival order of posts: ``(received_at, post_id)``."""
    return F.struct(F.col(received_at).alias("t"), F.col(post_id).alias("p"))


class ChangeFeed:
    """The change feed parsed, typed and validated against a product catalogue.

    ``posts`` is the raw feed (``post_id, received_at, body``; repeated deliveries
    allowed); ``catalog`` the product catalogue the feed is applied to.  With
    ``date_format``, such as ``DD.MM.YYYY``, dates must be in that format and no other.  The
    typed records and lines, and the per-post status, are written as tables in
    the session's shared checkpoint folder: every downstream table reads them,
    the JSON is parsed once, and a lost executor never sends the job back to
    the raw bodies.
    """

    def __init__(self, posts: DataFrame, catalog: DataFrame, date_format: str | None = None):
        self.posts = raw.distinct_posts(posts)
        self.date_format = date_format
        self.catalog_skus = catalog.select("sku").where(F.col("sku").isNotNull())

    @staticmethod
    def _materialize(df: DataFrame, label: str) -> DataFrame:
        return materialize(df, label)

    @cached_property
    def parsed(self) -> DataFrame:
        return raw.parse_bodies(self.posts)

    @cached_property
    def _typed(self) -> DataFrame:
        """Typed records plus one row (``pos`` NULL) per post whose body is not an array
        of records; written once."""
        exploded = self.parsed.select(
            "post_id", "received_at", "body_status",
            F.posexplode_outer(F.when(F.col("body_status") == raw.BODY_OK, F.col("records")))
            .alias("pos", "rec"))
        # the whole record is not needed once typed; only its lines are exploded later
        return self._materialize(type_records(exploded, self.date_format).drop("rec"), "feed-records")

    @cached_property
    def records(self) -> DataFrame:
        """All records of well-formed bodies, typed, with ``problem``."""
        return self._typed.where(F.col("pos").isNotNull()).drop("items", "body_status")

    @cached_property
    def lines(self) -> DataFrame:
        """All lines of confirmed records, typed (exploded from the written records)."""
        return type_lines(self._typed.where(F.col("pos").isNotNull()))

    @cached_property
    def status(self) -> DataFrame:
        """``post_id, received_at, accepted, reject_pos, reason`` for every distinct post."""
        body = self._typed.where(F.col("pos").isNull() | (F.col("pos") == 0)).select(
            "post_id", "received_at", "body_status")
        first_problem = (self.records.where(F.col("problem").isNotNull())
                         .groupBy("post_id")
                         .agg(F.min(F.struct("pos", "problem")).alias("_base")))
        # SKUs sent without a name and not named elsewhere in the post or in the catalogue
        lines = self.lines.where(F.col("sku").isNotNull())
        named = lines.where(~F.col("name_is_null") & F.col("product_name").isNotNull()).select(
            "post_id", "sku").distinct()
        needs = self._materialize(
            lines.where(F.col("name_is_null"))
            .join(named, ["post_id", "sku"], "left_anti")
            .join(self.catalog_skus, "sku", "left_anti")
            .groupBy("post_id", "received_at", "sku").agg(F.min("pos").alias("need_pos")), "feed-needs")
        ok = F.col("body_status") == raw.BODY_OK
        base_pos = F.col("_base.pos")
        base_reason = F.when(F.col("_base").isNotNull(), F.col("_base.problem"))
        if needs.isEmpty():
            out = body.join(first_problem, "post_id", "left").select(
                "post_id", "received_at", (ok & F.col("_base").isNull()).alias("accepted"),
                F.when(ok, base_pos).cast("int").alias("reject_pos"),
                F.when(~ok, F.col("body_status")).otherwise(base_reason).alias("reason"))
            return self._materialize(out, "feed-status")
        carried = lines.select("post_id", "received_at", "sku").distinct()
        clean = (body.where(ok).join(first_problem, "post_id", "left_anti").select("post_id", "received_at"))
        accepted = self._settle(clean, needs, carried)
        known = self._known_before(accepted, carried)
        unmet = (needs.join(known, "sku", "left")
                 .where(F.col("_known").isNull() | (F.col("_known") >= post_rank()))
                 .groupBy("post_id").agg(F.min("need_pos").alias("_need_pos")))
        need_reason = F.lit("line without a name for a SKU not registered yet")
        out = (body.join(first_problem, "post_id", "left").join(unmet, "post_id", "left")
               .join(accepted.select("post_id", F.lit(True).alias("_ok")), "post_id", "left"))
        need_pos = F.col("_need_pos")
        use_need = need_pos.isNotNull() & (base_pos.isNull() | (need_pos < base_pos))
        return self._materialize(out.select(
            "post_id", "received_at",
            F.coalesce(F.col("_ok"), F.lit(False)).alias("accepted"),
            F.when(~ok, F.lit(None).cast("int")).when(use_need, need_pos).otherwise(base_pos)
            .cast("int").alias("reject_pos"),
            F.when(~ok, F.col("body_status")).when(use_need, need_reason).otherwise(base_reason)
            .alias("reason"),
        ), "feed-status")

    @staticmethod
    def _known_before(accepted: DataFrame, carried: DataFrame) -> DataFrame:
        """Earliest accepted post carrying each SKU, as a rank: ``sku, _known``."""
        return (carried.join(accepted.select("post_id"), "post_id", "left_semi")
                .groupBy("sku").agg(F.min(post_rank()).alias("_known")))

    def _settle(self, clean: DataFrame, needs: DataFrame, carried: DataFrame) -> DataFrame:
        """Accepted posts: clean posts whose unnamed SKUs an earlier accepted post registered.

        Starts from the clean posts that need nothing and widens the set until
        it stops growing.  A post is added only when each SKU it needs appears
        in an accepted post ranked before it, so every added post is truly
        accepted; and by induction on arrival order every accepted post is
        eventually added.  Each round is a join over post-level rows; the
        number of rounds is the longest chain of such dependencies, and each
        round's result is checkpointed so the plan does not grow with it.
        """
        need_posts = needs.select("post_id").distinct()
        free = clean.join(need_posts, "post_id", "left_anti")
        pending = clean.join(need_posts, "post_id", "left_semi")
        accepted = self._materialize(free, "feed-accepted")
        size = accepted.count()
        while True:
            known = self._known_before(accepted, carried)
            blocked = (needs.join(pending.select("post_id"), "post_id", "left_semi")
                       .join(known, "sku", "left")
                       .where(F.col("_known").isNull() | (F.col("_known") >= post_rank()))
                       .select("post_id").distinct())
            grown = self._materialize(free.unionByName(pending.join(blocked, "post_id", "left_anti")),
                                      "feed-accepted")
            new_size = grown.count()
            if new_size == size:
                return grown
            accepted, size = grown, new_size

    @cached_property
    def accepted_records(self) -> DataFrame:
        """Typed records of accepted posts: ``post_id, received_at, pos, order_id, client_id,
        client, date, total_sum, price_type, confirmed``."""
        ok = self.status.where("accepted").select("post_id")
        return (self.records.join(ok, "post_id", "left_semi")
                .select("post_id", "received_at", "pos", "order_id", "client_id", "client", "date",
                        "total_sum", "price_type", "confirmed"))

    @cached_property
    def accepted_lines(self) -> DataFrame:
        """Typed lines of confirmed records of accepted posts."""
        ok = self.status.where("accepted").select("post_id")
        return (self.lines.join(ok, "post_id", "left_semi")
                .select("post_id", "received_at", "pos", "order_id", "line_no", "sku", "product_name",
                        "qty", "price", "total", "vat", "selfcost"))

    def rejected_posts(self) -> DataFrame:
        """The posts that the ingest rejects, as received."""
        return self.posts.join(self.status.where(~F.col("accepted")).select("post_id"), "post_id", "left_semi")

    def unpersist(self) -> None:
        """Drop references to the materialized parse; the feed must not be used afterwards."""
        for name in ("_typed", "records", "lines", "status", "accepted_records", "accepted_lines"):
            self.__dict__.pop(name, None)

    def for_post(self, post_id: int) -> "PostSlice":
        return PostSlice(self, post_id)


class PostSlice:
    """The accepted records and lines of one post."""

    def __init__(self, feed: ChangeFeed, post_id: int):
        self.post_id = post_id
        self.records = feed.accepted_records.where(F.col("post_id") == F.lit(post_id))
        self.lines = feed.accepted_lines.where(F.col("post_id") == F.lit(post_id))


def validate_order_posts(feed: ChangeFeed) -> DataFrame:
    """``post_id, reject_pos, reason`` for every post the ingest rejects."""
    return feed.status.where(~F.col("accepted")).select("post_id", "reject_pos", "reason")


def normalize_order_records(feed: ChangeFeed) -> DataFrame:
    """Typed records of accepted posts with resolved order and client keys."""
    return feed.accepted_records.select(
        "post_id", "pos", "order_id", "client_id", "client", "date", "total_sum", "price_type", "confirmed")


def explode_post_lines(feed: ChangeFeed) -> DataFrame:
    """Typed lines of confirmed records of accepted posts, numbered from one."""
    return feed.accepted_lines.select(
        "post_id", "pos", "order_id", "line_no", "sku", "product_name", "qty", "price", "total",
        "vat", "selfcost")


def ingest_counts(feed: ChangeFeed) -> DataFrame:
    """Per post with an array body: ``post_id, sales_items_processed, items_processed,
    total_sales_with_items`` as the ingest reply reports them (records, not items)."""
    arrays = feed.parsed.where(F.col("records").isNotNull())

    def is_true(r):
        return F.coalesce((F.schema_of_variant(_node(r, "confirmed")) == "BOOLEAN")
                          & F.try_variant_get(r, "$.confirmed", "boolean"), F.lit(False))

    def n_items(r):
        return F.coalesce(F.size(F.try_variant_get(r, "$.items", "array<variant>")), F.lit(0))

    true_recs = F.filter("records", is_true)
    return arrays.select(
        "post_id",
        F.aggregate(F.transform(true_recs, n_items), F.lit(0).cast("bigint"),
                    lambda acc, n: acc + n).alias("sales_items_processed"),
        F.size("records").cast("bigint").alias("items_processed"),
        F.size(true_recs).cast("bigint").alias("total_sales_with_items"))


def order_delete_requests(feed: ChangeFeed, orders: DataFrame) -> DataFrame:
    """Unconfirmed records of accepted posts, with ``in_store`` for a stored order id."""
    stored = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn(
        "in_store", F.lit(True))
    deletes = feed.accepted_records.where(~F.col("confirmed"))
    return (deletes.join(stored, "order_id", "left")
            .select("post_id", "received_at", "pos", "order_id",
                    F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store")))


def new_clients_in_posts(feed: ChangeFeed, clients: DataFrame) -> DataFrame:
    """Client keys of confirmed records that the registry lacks, with first name and post."""
    recs = feed.accepted_records.where(F.col("confirmed") & F.col("client_id").isNotNull())
    first = F.min(F.struct(post_rank().alias("r"), F.col("pos"), F.col("client"))).alias("_first")
    per_key = recs.groupBy("client_id").agg(first, F.count("*").alias("records"))
    return (per_key.join(clients.select("client_id"), "client_id", "left_anti")
            .select("client_id", F.col("_first.client").alias("client_name"),
                    F.col("_first.r.p").alias("first_post_id"), "records"))


def new_products_in_posts(feed: ChangeFeed, products: DataFrame) -> DataFrame:
    """SKUs on accepted lines that the catalogue lacks, with first name, first post and line count."""
    lines = feed.accepted_lines.where(F.col("sku").isNotNull())
    order = F.struct(post_rank().alias("r"), F.col("pos"), F.col("line_no"))
    per_sku = lines.groupBy("sku").agg(
        F.min(F.when(F.col("product_name").isNotNull(), F.struct(order.alias("o"), F.col("product_name"))))
        .alias("_named"),
        F.min(order).alias("_first"),
        F.count("*").alias("lines"))
    return (per_sku.join(products.select("sku"), "sku", "left_anti")
            .select("sku", F.col("_named.product_name").alias("product_name"),
                    F.col("_first.r.p").alias("first_post_id"), "lines"))


def late_order_changes(feed: ChangeFeed, max_lag_days: int = 30) -> DataFrame:
    """Confirmed records dated more than ``max_lag_days`` before arrival, or after it."""
    recs = feed.accepted_records.where(F.col("confirmed"))
    lag = F.datediff(raw.utc_date("received_at"), F.col("date"))
    return (recs.withColumn("lag_days", lag)
            .where((F.col("lag_days") > F.lit(int(max_lag_days))) | (F.col("lag_days") < 0))
            .select("post_id", "pos", "order_id", "date", "received_at", "lag_days"))


def duplicate_post_deliveries(posts: DataFrame) -> DataFrame:
    """Posts delivered more than once, or whose body repeats an earlier post's body.

    Bodies are grouped by their SHA-256 digest and length, so only 40 bytes per
    post cross the shuffle however large the bodies are.
    """
    per_post = posts.groupBy("post_id").agg(
        F.min("received_at").alias("received_at"), F.count("*").alias("deliveries"),
        F.first(F.sha2("body", 256)).alias("_digest"), F.first(F.length("body")).alias("_len"))
    first = per_post.groupBy("_digest", "_len").agg(F.min(post_rank()).alias("_first"))
    return (per_post.join(first, ["_digest", "_len"])
            .select("post_id", "received_at", "deliveries", F.col("_first.p").alias("first_post_id"))
            .where((F.col("deliveries") > 1) | (F.col("first_post_id") != F.col("post_id"))))


# Reference SQL (DuckDB, the feed registered as the view order_posts).
INGEST_COUNTS_SQL = """
WITH p AS (SELECT post_id, any_value(body) AS body FROM order_posts GROUP BY post_id),
a AS (SELECT post_id, body FROM p WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT a.post_id, u.value AS rec FROM a, json_each(a.body) u),
t AS (SELECT post_id, count(*) AS n,
             sum(CASE WHEN json_type(rec, '$.items') = 'ARRAY' THEN json_array_length(rec, '$.items') ELSE 0 END) AS lines
      FROM e WHERE json_type(rec, '$.confirmed') = 'BOOLEAN' AND CAST(json_extract(rec, '$.confirmed') AS BOOLEAN)
      GROUP BY post_id)
SELECT a.post_id, CAST(coalesce(t.lines, 0) AS BIGINT) AS sales_items_processed,
       CAST(json_array_length(a.body) AS BIGINT) AS items_processed,
       CAST(coalesce(t.n, 0) AS BIGINT) AS total_sales_with_items
FROM a LEFT JOIN t ON a.post_id = t.post_id
"""
DUPLICATE_POST_DELIVERIES_SQL = """
WITH p AS (SELECT post_id, min(received_at) AS received_at, count(*) AS deliveries, any_value(body) AS body
           FROM order_posts GROUP BY post_id),
f AS (SELECT body, arg_min(post_id, (received_at, post_id)) AS first_post_id FROM p GROUP BY body)
SELECT p.post_id, p.received_at, p.deliveries, f.first_post_id
FROM p JOIN f ON p.body = f.body
WHERE p.deliveries > 1 OR f.first_post_id <> p.post_id
"""
