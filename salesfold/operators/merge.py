"""Merging accepted change records into the stored tables.

Every function maps ``(stored table, accepted changes) -> next table`` and
accepts the changes of one post or of many posts at once.  Applying many posts
in one pass gives the same table as applying them one after another in arrival
order, because each output row is decided by a rank over the changes:

* posts apply in arrival order ``(received_at, post_id)``;
* within a post, deletes (unconfirmed records) apply before upserts, and among
  upserts of one order the last record by position wins;
* an order's stored lines and created_at survive only if no delete of the
  order was applied; after its last delete the order starts afresh.

Every output keeps the stored table's columns, names and types (the branches
carry the typed change values), so merges chain without re-casting.  Each
merge reads the stored table once in full — a left join with the per-key
outcome of the changes keeps, updates or drops every stored row — and once
more for its key column only, to find the changed keys it lacks (the
inserts).  The outcomes are one row per changed key and are written before
the merge, as are the changed lines, so Spark knows their size and broadcasts them when they are small:
the large stored table is then never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.operators.changes import post_rank
from salesfold.sources.store import materialize


def _select_changes(records: DataFrame, deletes: bool, upserts: bool) -> DataFrame:
    if deletes and upserts:
        return records
    if upserts:
        return records.where(F.col("confirmed"))
    if deletes:
        return records.where(~F.col("confirmed"))
    return records.limit(0)


def _record_rank() -> F.Column:
    """Total order of the records touching one order key."""
    return F.struct(F.col("received_at").alias("t"), F.col("post_id").alias("p"),
                    F.col("confirmed").cast("int").alias("c"), F.col("pos").alias("pos"))


def order_outcomes(records: DataFrame, deletes: bool = True, upserts: bool = True) -> DataFrame:
    """Per order key: the winning record, the last delete and the first (re)insert after it.

    Columns: ``order_id, win (struct), last_delete (post rank or NULL), inserted_at``.
    """
    recs = _select_changes(records, deletes, upserts).where(F.col("order_id").isNotNull())
    per_key = recs.groupBy("order_id").agg(
        F.max(F.struct(_record_rank().alias("r"), "confirmed", "client_id", "date", "total_sum",
                       "price_type", "received_at")).alias("win"),
        F.max(F.when(~F.col("confirmed"), post_rank())).alias("last_delete"))
    inserts = (recs.where(F.col("confirmed")).select("order_id", "received_at", "post_id")
               .join(per_key.select("order_id", "last_delete"), "order_id")
               .where(F.col("last_delete").isNull() | (post_rank() >= F.col("last_delete")))
               .groupBy("order_id").agg(F.min("received_at").alias("inserted_at")))
    return per_key.join(inserts, "order_id", "left")


def compact_order_changes(records: DataFrame) -> DataFrame:
    """Net effect per order key: ``order_id, action, post_id, pos, last_delete_post_id``."""
    out = order_outcomes(records)
    return out.select(
        "order_id",
        F.when(F.col("win.confirmed"), F.lit("upsert")).otherwise(F.lit("delete")).alias("action"),
        F.col("win.r.p").alias("post_id"), F.col("win.r.pos").alias("pos"),
        F.col("last_delete.p").alias("last_delete_post_id"))


def merge_orders(orders: DataFrame, records: DataFrame, deletes: bool = True,
                 upserts: bool = True, outcomes: DataFrame | None = None) -> DataFrame:
    """Order headers after applying the records (see module doc).

    ``outcomes`` may pass :func:`order_outcomes` of the same records and flags,
    computed once for several merges.
    """
    outcomes = order_outcomes(records, deletes, upserts) if outcomes is None else outcomes
    win = F.col("win")
    fresh = F.col("last_delete").isNotNull()
    changed = win.isNotNull()

    def pick(name, new):
        return F.when(changed, new).otherwise(F.col(name)).alias(name)

    # one pass over the stored rows: each is kept, updated or (if deleted) dropped
    stored = orders.join(outcomes, "order_id", "left").where(~changed | F.col("win.confirmed")).select(
        "order_id", pick("client_id", F.col("win.client_id")), pick("date", F.col("win.date")),
        pick("total_sum", F.col("win.total_sum")), pick("price_type", F.col("win.price_type")),
        pick("status", F.when(fresh, F.lit("confirmed")).otherwise(F.col("status"))),
        pick("created_at", F.when(fresh, F.col("inserted_at")).otherwise(F.col("created_at"))),
        pick("updated_at", F.col("win.received_at")))
    inserted = (outcomes.where(F.col("win.confirmed"))
                .join(orders.select("order_id"), "order_id", "left_anti")
                .select("order_id", F.col("win.client_id").alias("client_id"), F.col("win.date").alias("date"),
                        F.col("win.total_sum").alias("total_sum"), F.col("win.price_type").alias("price_type"),
                        F.lit("confirmed").alias("status"), F.col("inserted_at").alias("created_at"),
                        F.col("win.received_at").alias("updated_at")))
    return stored.unionByName(inserted)


_LINE_VALUES = ("sku", "product_name", "qty", "price", "total", "vat", "selfcost")


def merge_lines(stored: DataFrame, records: DataFrame, lines: DataFrame, deletes: bool = True,
                upserts: bool = True, replace_lines: bool = False,
                outcomes: DataFrame | None = None) -> DataFrame:
    """Order lines after applying the records and their lines.

    By default lines are upserted by ``(order_id, line_no)``, replacing every
    value even with NULL, and stored lines numbered above a re-sent order's new
    line count stay.  With ``replace_lines`` a re-sent order's lines replace all
    its stored lines.  A delete removes all lines of the order.
    """
    outcomes = order_outcomes(records, deletes, upserts) if outcomes is None else outcomes
    if replace_lines:
        return _replace_lines(stored, outcomes, lines)
    last_delete = outcomes.select("order_id", "last_delete")
    cand = (lines.where(F.col("order_id").isNotNull())
            .join(last_delete, "order_id", "inner")
            .where(F.col("last_delete").isNull() | (post_rank() >= F.col("last_delete"))))
    if not upserts:
        cand = cand.limit(0)
    rank = F.struct(F.col("received_at").alias("t"), F.col("post_id").alias("p"), F.col("pos").alias("pos"))
    sent = cand.select("order_id", "line_no", F.struct(rank.alias("r"), *_LINE_VALUES).alias("win"), "received_at")
    # the stored lines of changed orders, by key only: what is sent for them is no insert
    held = stored.select("order_id", "line_no").join(last_delete, "order_id").select(
        "order_id", "line_no", F.col("last_delete").isNotNull().alias("wiped"))
    changed = materialize(
        sent.unionByName(held, allowMissingColumns=True).groupBy("order_id", "line_no")
        .agg(F.max("win").alias("win"), F.min("received_at").alias("first_at"), F.max("wiped").alias("wiped"))
        .where(F.col("win").isNotNull() | F.col("wiped")), "line-changes")
    # one pass over the stored lines, in one join: dropped when their order was deleted,
    # replaced when the feed sends the same line number, kept otherwise
    hits = changed.where(F.col("wiped").isNotNull()).select(
        F.col("order_id").alias("_order"), F.col("line_no").alias("_line"), "wiped",
        F.when(~F.col("wiped"), F.col("win")).alias("win"))
    hit = F.col("win").isNotNull()
    kept = (stored.join(hits, (F.col("order_id") == F.col("_order")) & F.col("line_no").eqNullSafe(F.col("_line")), "left")
            .where(~F.coalesce("wiped", F.lit(False)))
            .select("order_id", "line_no",
                    *[F.when(hit, F.col(f"win.{c}")).otherwise(F.col(c)).alias(c) for c in _LINE_VALUES],
                    "created_at"))
    inserted = changed.where(hit & F.coalesce("wiped", F.lit(True))).select(
        "order_id", "line_no", *[F.col(f"win.{c}").alias(c) for c in _LINE_VALUES],
        F.col("first_at").alias("created_at"))
    return kept.unionByName(inserted)


def _replace_lines(stored: DataFrame, outcomes: DataFrame, lines: DataFrame) -> DataFrame:
    touched = outcomes.select("order_id")
    winners = outcomes.where(F.col("win.confirmed")).select(
        "order_id", F.col("win.r.p").alias("post_id"), F.col("win.r.pos").alias("pos"),
        F.col("win.received_at").alias("created_at"))
    fresh = lines.join(winners, ["order_id", "post_id", "pos"], "inner").select(
        "order_id", "line_no", *_LINE_VALUES, "created_at")
    return stored.join(touched, "order_id", "left_anti").unionByName(fresh)


def register_clients(clients: DataFrame, records: DataFrame) -> DataFrame:
    """Client registry plus the unseen client keys of confirmed records; first name sent wins."""
    recs = records.where(F.col("confirmed") & F.col("client_id").isNotNull())
    first = recs.groupBy("client_id").agg(
        F.min(F.struct(_record_rank().alias("r"), "client", "received_at")).alias("_f"))
    new = first.join(clients.select("client_id"), "client_id", "left_anti").select(
        "client_id", F.col("_f.client").alias("client_name"),
        F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("string").alias("address"),
        F.col("_f.received_at").alias("created_at"), F.col("_f.received_at").alias("updated_at"))
    return clients.unionByName(new)


def register_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue plus the unseen SKUs of accepted lines, as active products named by their
    first non-null line name, or by the SKU itself when no line names it."""
    lines = lines.where(F.col("sku").isNotNull())
    order = F.struct(F.col("received_at").alias("t"), F.col("post_id").alias("p"),
                     F.col("pos").alias("pos"), F.col("line_no").alias("line_no"))
    per_sku = lines.groupBy("sku").agg(
        F.min(F.when(F.col("product_name").isNotNull(), F.struct(order.alias("o"), "product_name")))
        .alias("_named"),
        F.min(F.struct(order.alias("o"), "received_at")).alias("_first"))
    new = per_sku.join(products.select("sku"), "sku", "left_anti").select(
        "sku", F.coalesce("_named.product_name", "sku").alias("product_name"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("category", "string"), ("brand", "string"), ("description", "string"),
           ("unit_price", "decimal(14,2)"), ("cost_price", "decimal(14,2)"))],
        F.lit(True).alias("is_active"),
        F.col("_first.received_at").alias("created_at"), F.col("_first.received_at").alias("updated_at"))
    return products.unionByName(new)


def delete_orders_cascade(orders: DataFrame, lines: DataFrame, records: DataFrame):
    """Orders and lines without the orders named by unconfirmed records.

    Unknown keys are ignored; clients and products are never removed.
    Returns ``(orders, lines)``.
    """
    keys = records.where(~F.col("confirmed") & F.col("order_id").isNotNull()).select("order_id").distinct()
    return (orders.join(keys, "order_id", "left_anti"), lines.join(keys, "order_id", "left_anti"))
