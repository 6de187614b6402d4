"""Runnable jobs: each reads the store under ``tables_dir`` and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults,
so a scheduler or the command line can run it by name.  Reports that need a
"now" take ``as_of``; by default it is the end of the latest stored order day,
so a report over a restored or delayed store still covers its most recent data.
"""

from __future__ import annotations

import datetime as dt
import random
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold import schemas
from salesfold.functions.periods import ALL_HISTORY, day_or_days_ago, inclusive_range, report_period, since
from salesfold.operators import activity, changes, history, lifecycle, merge, order_value, pareto, quality, restated
from salesfold.operators import summaries, views
from salesfold.operators.changes import ChangeFeed
from salesfold.plans import replay
from salesfold.sources import ddl
from salesfold.sources import posts as raw_posts
from salesfold.sources.export import export_report as export, labelled
from salesfold.sources.files import read_order_files
from salesfold.sources.store import CLUSTER_BY, Store, conform, materialize, read_posts, read_store, read_table, scratch_dir
from salesfold.streaming import archive


def latest_as_of(store: Store) -> dt.datetime:
    """Midnight after the latest stored order date (one small aggregate)."""
    last = store.orders.agg(F.max("date")).first()[0]
    if last is None:
        return dt.datetime.combine(dt.date.today(), dt.time(0))
    return dt.datetime.combine(last + dt.timedelta(days=1), dt.time(0))


def _store_and_as_of(spark: SparkSession, tables_dir: str, as_of):
    store = read_store(spark, tables_dir)
    return store, (as_of if as_of is not None else latest_as_of(store))


# --- base views ---------------------------------------------------------------

def order_view(spark: SparkSession, tables_dir: str, start_date=None, as_of=None) -> DataFrame:
    """One row per order with its client's name, optionally from ``start_date``."""
    store, as_of = _store_and_as_of(spark, tables_dir, as_of) if start_date is not None else (
        read_store(spark, tables_dir), None)
    return views.order_view(store, since(start_date, as_of))


def line_view(spark: SparkSession, tables_dir: str, start_date=None, as_of=None) -> DataFrame:
    """One row per order line with client, date and item label."""
    store, as_of = _store_and_as_of(spark, tables_dir, as_of) if start_date is not None else (
        read_store(spark, tables_dir), None)
    return views.line_view(store, since(start_date, as_of))


def orders_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders left-joined to their lines."""
    return views.orders_with_lines(read_store(spark, tables_dir))


# --- revenue ------------------------------------------------------------------

def revenue_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime revenue and distinct orders per client name."""
    return pareto.revenue_by_client(read_store(spark, tables_dir))


def revenue_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime line revenue and distinct orders per item label."""
    return pareto.revenue_by_item(views.line_view(read_store(spark, tables_dir)))


def revenue_by_client_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Revenue per client name with a sketch-based distinct order count."""
    return pareto.revenue_by_client_approx(read_store(spark, tables_dir), rsd=rsd)


def revenue_by_item_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Line revenue per item label with a sketch-based distinct order count."""
    return pareto.revenue_by_item_approx(views.line_view(read_store(spark, tables_dir)), rsd)


# --- ABC ----------------------------------------------------------------------

def abc_clients(spark: SparkSession, tables_dir: str, as_of=None, period_days=None,
                date_from=None, date_to=None, cumulative: str = "rounded") -> DataFrame:
    """ABC classes of clients over a period (default: the 30 days before ``as_of``)."""
    store, as_of = _store_and_as_of(spark, tables_dir, as_of)
    period = report_period(as_of, period_days, date_from, date_to, default_days=30)
    return pareto.abc_clients(store, period, cumulative)


def abc_clients_exact(spark: SparkSession, tables_dir: str, as_of=None, period_days=None,
                      date_from=None, date_to=None) -> DataFrame:
    """ABC classes of clients with the running share from running revenue."""
    return abc_clients(spark, tables_dir, as_of, period_days, date_from, date_to, cumulative="exact")


def abc_goods(spark: SparkSession, tables_dir: str, as_of=None, period_days=None,
              date_from=None, date_to=None, cumulative: str = "rounded") -> DataFrame:
    """ABC classes of item labels over a period (default: the 30 days before ``as_of``)."""
    store, as_of = _store_and_as_of(spark, tables_dir, as_of)
    period = report_period(as_of, period_days, date_from, date_to, default_days=30)
    return pareto.abc_goods(store, period, cumulative)


def abc_goods_exact(spark: SparkSession, tables_dir: str, as_of=None, period_days=None,
                    date_from=None, date_to=None) -> DataFrame:
    """ABC classes of item labels with the running share from running revenue."""
    return abc_goods(spark, tables_dir, as_of, period_days, date_from, date_to, cumulative="exact")


# --- average check ------------------------------------------------------------

def _optional_period(spark, tables_dir, as_of, period_days, date_from, date_to):
    if period_days is None and date_from is None and date_to is None:
        return read_store(spark, tables_dir), ALL_HISTORY
    store, as_of = _store_and_as_of(spark, tables_dir, as_of)
    return store, report_period(as_of, period_days, date_from, date_to)


def average_check_overall(spark: SparkSession, tables_dir: str, as_of=None, period_days=None,
                          date_from=None, date_to=None) -> DataFrame:
    """Average order value over all orders in an optional period, one row."""
    store, period = _optional_period(spark, tables_dir, as_of, period_days, date_from, date_to)
    return order_value.average_check_overall(store, period)


def average_check_client(spark: SparkSession, tables_dir: str, as_of=None, period_days=None,
                         date_from=None, date_to=None) -> DataFrame:
    """Average order value per client name."""
    store, period = _optional_period(spark, tables_dir, as_of, period_days, date_from, date_to)
    return order_value.average_check_client(store, period)


def average_check_month(spark: SparkSession, tables_dir: str, as_of=None, period_days=None,
                        date_from=None, date_to=None) -> DataFrame:
    """Average order value per calendar month."""
    store, period = _optional_period(spark, tables_dir, as_of, period_days, date_from, date_to)
    return order_value.average_check_month(store, period)


def average_check_client_month(spark: SparkSession, tables_dir: str, as_of=None, period_days=None,
                               date_from=None, date_to=None) -> DataFrame:
    """Average order value per client name and month."""
    store, period = _optional_period(spark, tables_dir, as_of, period_days, date_from, date_to)
    return order_value.average_check_client_month(store, period)


def average_check_fallback(spark: SparkSession, tables_dir: str, dim=None, as_of=None,
                           period_days=None, date_from=None, date_to=None) -> DataFrame:
    """Average-check report for an unknown or missing dimension: overall plus a note."""
    store, period = _optional_period(spark, tables_dir, as_of, period_days, date_from, date_to)
    if dim in order_value.DIMENSIONS:
        raise ValueError(f"dim={dim!r} is a known dimension")
    return order_value.average_check_fallback(store, dim, period)


# --- lifecycle ----------------------------------------------------------------

def client_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First purchase date and amount per client name."""
    return lifecycle.first_purchase(read_store(spark, tables_dir))


def client_last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last purchase, its amount, order count and spend per client name."""
    return lifecycle.last_purchase(read_store(spark, tables_dir))


def new_customers(spark: SparkSession, tables_dir: str, as_of=None, period_days=None,
                  date_from=None, date_to=None) -> DataFrame:
    """Clients whose first purchase falls in the period (default: 7 days before ``as_of``)."""
    store, as_of = _store_and_as_of(spark, tables_dir, as_of)
    return lifecycle.new_customers(store, as_of, period_days, date_from, date_to)


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New clients and their first-order amounts per month."""
    return lifecycle.new_customers_by_month(read_store(spark, tables_dir))


def inactive_clients(spark: SparkSession, tables_dir: str, as_of=None, cutoff_days: int = 30,
                     start_date=None) -> DataFrame:
    """Clients without a purchase for ``cutoff_days`` (orders since ``start_date``)."""
    store, as_of = _store_and_as_of(spark, tables_dir, as_of)
    return lifecycle.inactive_clients(store, as_of, cutoff_days, since(start_date, as_of))


def purchase_frequency(spark: SparkSession, tables_dir: str, min_orders: int = 1, as_of=None, period_days=None,
                       date_from=None, date_to=None) -> DataFrame:
    """How often clients bought in a period (default: the 15 days before ``as_of``)."""
    store, as_of = _store_and_as_of(spark, tables_dir, as_of)
    period = report_period(as_of, period_days, date_from, date_to, default_days=15)
    return lifecycle.purchase_frequency(store, period, min_orders)


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients of each first-purchase month who still buy in later months."""
    return lifecycle.client_retention(read_store(spark, tables_dir))


# --- summaries ----------------------------------------------------------------

def total_sales_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime revenue per client id, with the client's name."""
    return summaries.total_sales_by_client(read_store(spark, tables_dir))


def top_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime quantity per SKU, with the catalogue name."""
    return summaries.top_selling_products(read_store(spark, tables_dir))


def daily_sales(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Order count and revenue per day in an inclusive range (default: the latest 90 days)."""
    store = read_store(spark, tables_dir)
    as_of = latest_as_of(store)
    first, last = (day_or_days_ago(default if day is None else day, as_of)
                   for day, default in ((date_from, 90), (date_to, 1)))
    return summaries.daily_sales(store.orders, inclusive_range(first, last))


def trailing_active_clients(spark: SparkSession, tables_dir: str, period_days: int = 30,
                            out_dir: str | None = None) -> DataFrame:
    """Clients who ordered in the days up to each date, estimated from daily summaries.

    The summaries are written to ``out_dir`` as ``daily_clients``; they answer any other period too.
    """
    store = read_store(spark, tables_dir)
    path = os.path.join(out_dir or scratch_dir(spark, "activity"), "daily_clients.parquet")
    activity.daily_summaries(store.orders, store.clients).write.parquet(path)
    return activity.trailing_active_clients(spark.read.parquet(path), period_days)


def declined_goods(spark: SparkSession, tables_dir: str, as_of=None, period_days=None,
                   date_from=None, date_to=None) -> DataFrame:
    """Items that earned less in a period (default: the latest 30 days) than in the one before."""
    store, as_of = _store_and_as_of(spark, tables_dir, as_of)
    return summaries.declined_goods(store, report_period(as_of, period_days, date_from, date_to, default_days=30))


def sample_orders(spark: SparkSession, tables_dir: str, start_date=None, n: int = 10, seed=None,
                  as_of=None) -> DataFrame:
    """A random sample of orders dated on or after ``start_date`` (default: the latest year).

    Without a ``seed`` every call draws anew.
    """
    seed = random.getrandbits(64) if seed is None else seed
    store, as_of = _store_and_as_of(spark, tables_dir, as_of)
    return summaries.sample_orders(store, since(start_date if start_date is not None else 365, as_of), n, seed)


def sample_orders_with_lines(spark: SparkSession, tables_dir: str, start_date=None, n: int = 10,
                             seed=None, as_of=None) -> DataFrame:
    """A random sample of orders with all their lines; without a ``seed`` every call draws anew."""
    seed = random.getrandbits(64) if seed is None else seed
    store, as_of = _store_and_as_of(spark, tables_dir, as_of)
    return summaries.sample_orders_with_lines(
        store, since(start_date if start_date is not None else 365, as_of), n, seed)


# --- quality ------------------------------------------------------------------

def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, NOT NULL and foreign-key violations of the stored tables."""
    return quality.check_constraints(read_store(spark, tables_dir).as_dict())


def namesake_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client names shared by several ids once case, spaces and Unicode form are ignored."""
    return quality.namesake_clients(read_store(spark, tables_dir))


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs whose lines carry several names or one other than the catalogue's."""
    return quality.product_name_variants(read_store(spark, tables_dir))


def order_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose amount differs from the sum of their line totals."""
    return quality.order_total_mismatch(read_store(spark, tables_dir))


# --- change feed ----------------------------------------------------------------

def _feed(spark: SparkSession, tables_dir: str):
    store = read_store(spark, tables_dir)
    return store, ChangeFeed(read_posts(spark, tables_dir), store.products)


def parse_order_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's JSON array split into one row per record, with its position."""
    return raw_posts.parse_order_posts(read_posts(spark, tables_dir))


def validate_order_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts the ingest rejects, with the position of the first bad record."""
    return changes.validate_order_posts(_feed(spark, tables_dir)[1])


def normalize_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of accepted posts with resolved order and client keys."""
    return changes.normalize_order_records(_feed(spark, tables_dir)[1])


def explode_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of confirmed records of accepted posts."""
    return changes.explode_post_lines(_feed(spark, tables_dir)[1])


def order_delete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete requests of accepted posts, marked by whether the order is stored."""
    store, feed = _feed(spark, tables_dir)
    return changes.order_delete_requests(feed, store.orders)


def new_clients_in_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client keys of accepted posts that the registry does not hold yet."""
    store, feed = _feed(spark, tables_dir)
    return changes.new_clients_in_posts(feed, store.clients)


def new_products_in_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs of accepted posts that the catalogue does not hold yet."""
    store, feed = _feed(spark, tables_dir)
    return changes.new_products_in_posts(feed, store.products)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-post record and line counts as the ingest reply reports them."""
    return changes.ingest_counts(_feed(spark, tables_dir)[1])


def compact_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net effect of the whole feed per order key."""
    return merge.compact_order_changes(_feed(spark, tables_dir)[1].accepted_records)


def duplicate_post_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts delivered twice or re-sent with an identical body."""
    return changes.duplicate_post_deliveries(read_posts(spark, tables_dir))


def late_order_changes(spark: SparkSession, tables_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Confirmed records dated long before their arrival, or after it."""
    return changes.late_order_changes(_feed(spark, tables_dir)[1], max_lag_days)


def affected_report_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose stored orders the feed alters."""
    store, feed = _feed(spark, tables_dir)
    return replay.affected_report_months(feed, store.orders)


# --- replay and single-post merges ----------------------------------------------

def replay_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 replace_lines: bool = False) -> Store:
    """Apply the whole feed and write the four resulting tables; returns them as read back."""
    store, feed = _feed(spark, tables_dir)
    out_dir = out_dir or scratch_dir(spark, "replay")
    replay.commit_store(replay.replay_feed(store, feed, replace_lines), out_dir)
    return replay.read_committed(spark, out_dir)


def ingest_order_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole feed and report on each post: ``post_id, accepted, reject_pos, reason``.

    The four resulting tables are committed together in ``out_dir``, beside the
    ``quarantine`` of rejected posts, which change no table.
    """
    store, feed = _feed(spark, tables_dir)
    return replay.ingest_feed(store, feed, out_dir or scratch_dir(spark, "ingest"))


def load_order_files(spark: SparkSession, tables_dir: str, path: str, out_dir: str | None = None) -> DataFrame:
    """Load JSON files of orders, one at ``path`` or all in that folder; returns the order headers.

    Each file is one post: it is applied as a whole or rejected.  The four resulting tables are committed
    together in ``out_dir``, with ``post_outcomes`` and the ``quarantine`` of rejected files.
    """
    store = read_store(spark, tables_dir)
    out_dir = out_dir or scratch_dir(spark, "load")
    feed = ChangeFeed(read_order_files(spark, path), store.products)
    # opening many small files costs more than reading them, so each is opened once; rejected
    # posts go to the quarantine as they were judged, even if a file has changed since
    feed.posts = materialize(feed.posts, "order-files")
    replay.ingest_feed(store, feed, out_dir)
    return replay.read_committed(spark, out_dir).orders


def retry_rejected_posts(spark: SparkSession, tables_dir: str, date_format: str = "DD.MM.YYYY",
                         out_dir: str | None = None) -> DataFrame:
    """Apply the feed, then its rejected posts again with dates in ``date_format``; returns the order headers.

    Saves the orders of senders that write dates in another way.  A retried post overwrites later changes.
    The four resulting tables are committed together in ``out_dir``, with the retried posts'
    ``post_outcomes`` and the ``quarantine`` of those that fail again.
    """
    store, feed = _feed(spark, tables_dir)
    rejected = materialize(feed.rejected_posts(), "rejected-posts")
    # no report reads these tables, so they are not sorted as a committed version is
    store = Store(*[materialize(df, f"before-retry-{name}") for name, df in replay.replay_feed(store, feed).as_dict().items()])
    out_dir = out_dir or scratch_dir(spark, "retry")
    replay.ingest_feed(store, ChangeFeed(rejected, store.products, date_format), out_dir)
    return replay.read_committed(spark, out_dir).orders


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each order has had through the feed, with its period of validity."""
    store, feed = _feed(spark, tables_dir)
    return history.order_history(store.orders, feed.accepted_records).drop("ended_by")


def refresh_monthly_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the monthly client sales up to date after the feed; returns every restated figure, before and after.

    Only orders that the feed names are counted again.  The new ``monthly_sales`` table is written to
    ``out_dir`` beside the four tables after the feed.
    """
    store, feed = _feed(spark, tables_dir)
    out_dir = out_dir or scratch_dir(spark, "monthly")
    after = replay.read_committed(spark, replay.commit_store(replay.replay_feed(store, feed), out_dir))
    before = materialize(restated.monthly_sales(store.orders, store.clients), "monthly-sales")
    changed = materialize(feed.accepted_records.select("order_id").distinct(), "changed-orders")
    path = os.path.join(out_dir, "monthly_sales.parquet")
    restated.refresh_monthly_sales(before, *[orders.join(changed, "order_id", "left_semi") for orders in (store.orders, after.orders)],
                                   after.clients).write.parquet(path)
    return restated.restated_figures(before, spark.read.parquet(path))


def _replay_one(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None) -> DataFrame:
    """Apply the whole feed and write only table ``name``; returns it as read back."""
    store, feed = _feed(spark, tables_dir)
    table = replay.replay_feed(store, feed).as_dict()[name]
    return _write_one(table, spark, name, out_dir or scratch_dir(spark, "replay"))


def replay_order_headers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order headers after the whole change feed."""
    return _replay_one(spark, tables_dir, "order_headers", out_dir)


def replay_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines after the whole change feed."""
    return _replay_one(spark, tables_dir, "order_lines", out_dir)


def replay_client_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Client registry after the whole change feed."""
    return _replay_one(spark, tables_dir, "client_registry", out_dir)


def replay_product_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product catalogue after the whole change feed."""
    return _replay_one(spark, tables_dir, "product_catalog", out_dir)


def stale_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines left above a re-sent order's new line count after the whole feed."""
    store, feed = _feed(spark, tables_dir)
    out_dir = out_dir or scratch_dir(spark, "replay")
    replay.commit_store(replay.replay_feed(store, feed), out_dir)
    return replay.stale_order_lines(feed, replay.read_committed(spark, out_dir).lines)


def check_replayed_constraints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Constraint violations of the four tables after the whole feed."""
    return quality.check_constraints(replay_store(spark, tables_dir, out_dir).as_dict())


def _one_post(spark, tables_dir, post_id):
    store, feed = _feed(spark, tables_dir)
    post_id = replay.largest_accepted_post(feed) if post_id is None else post_id
    return store, feed, post_id


def _write_one(df: DataFrame, spark: SparkSession, name: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or scratch_dir(spark, name)
    out = conform(df, schemas.STORE[name])
    if name in CLUSTER_BY:
        out = out.sortWithinPartitions(*CLUSTER_BY[name])
    out.write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    return read_table(spark, out_dir, name)


def register_clients(spark: SparkSession, tables_dir: str, post_id: int | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Client registry after registering one post's unseen clients (default: the largest post)."""
    store, feed, post_id = _one_post(spark, tables_dir, post_id)
    out = merge.register_clients(store.clients, feed.for_post(post_id).records)
    return _write_one(out, spark, "client_registry", out_dir)


def register_products(spark: SparkSession, tables_dir: str, post_id: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Catalogue after registering one post's unseen SKUs."""
    store, feed, post_id = _one_post(spark, tables_dir, post_id)
    out = merge.register_products(store.products, feed.for_post(post_id).lines)
    return _write_one(out, spark, "product_catalog", out_dir)


def upsert_order_headers(spark: SparkSession, tables_dir: str, post_id: int | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Order headers after upserting one post's confirmed records (its deletes ignored)."""
    store, feed, post_id = _one_post(spark, tables_dir, post_id)
    out = merge.merge_orders(store.orders, feed.for_post(post_id).records, deletes=False)
    return _write_one(out, spark, "order_headers", out_dir)


def upsert_order_lines(spark: SparkSession, tables_dir: str, post_id: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Order lines after upserting one post's lines by order and line number."""
    store, feed, post_id = _one_post(spark, tables_dir, post_id)
    one = feed.for_post(post_id)
    out = merge.merge_lines(store.lines, one.records, one.lines, deletes=False)
    return _write_one(out, spark, "order_lines", out_dir)


def replace_order_lines(spark: SparkSession, tables_dir: str, post_id: int | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Order lines where each re-sent order's lines replace all its stored lines."""
    store, feed, post_id = _one_post(spark, tables_dir, post_id)
    one = feed.for_post(post_id)
    out = merge.merge_lines(store.lines, one.records, one.lines, deletes=False, replace_lines=True)
    return _write_one(out, spark, "order_lines", out_dir)


def delete_orders_cascade(spark: SparkSession, tables_dir: str, post_id: int | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Order headers (and lines, written alongside) without one post's deleted orders."""
    store, feed, post_id = _one_post(spark, tables_dir, post_id)
    orders, lines = merge.delete_orders_cascade(store.orders, store.lines, feed.for_post(post_id).records)
    out_dir = out_dir or scratch_dir(spark, "delete")
    _write_one(lines, spark, "order_lines", out_dir)
    return _write_one(orders, spark, "order_headers", out_dir)


def apply_confirmed_changes(spark: SparkSession, tables_dir: str, post_id: int | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Apply one post to all four tables, committed together; returns the order headers."""
    store, feed, post_id = _one_post(spark, tables_dir, post_id)
    out_dir = out_dir or scratch_dir(spark, "apply")
    replay.commit_store(replay.apply_post(store, feed, post_id), out_dir)
    return replay.read_committed(spark, out_dir).orders


def archive_raw_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every distinct post unchanged, by receipt day; returns the archive as read back."""
    out_dir = out_dir or scratch_dir(spark, "archive")
    archive.archive_posts(read_posts(spark, tables_dir), out_dir)
    return archive.read_archive(spark, out_dir)


# --- tables, exports and the report entry point ----------------------------------

def create_typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create any missing stored table empty with its fixed types, then describe the columns.

    Existing tables and their rows are left as they are; their columns are
    checked against the fixed schema.
    """
    ddl.create_missing_tables(spark, tables_dir)
    ddl.check_columns(spark, tables_dir)
    return ddl.describe_tables(spark, tables_dir)


def run_report(spark: SparkSession, tables_dir: str, report: str = "abc_clients",
               params: dict | None = None) -> DataFrame:
    """Run a report chosen by name with parameters given as text."""
    from salesfold.plans.catalog import run_report as run
    return run(spark, tables_dir, report, params)


def export_report(spark: SparkSession, tables_dir: str, report: str = "abc_clients",
                  params: dict | None = None, out_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """Run a report and write it as a labelled dataset; returns the dataset as read back."""
    from salesfold.plans.catalog import run_report as run
    out_dir = out_dir or scratch_dir(spark, "export")
    result = run(spark, tables_dir, report, params)
    path = export(result, out_dir, report, fmt=fmt)
    if fmt == "csv":
        return spark.read.options(header=True).schema(labelled(result).schema).csv(path)
    return spark.read.parquet(path)
