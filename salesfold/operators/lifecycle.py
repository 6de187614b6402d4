"""Client lifecycle: first and last purchases, new and inactive customers, frequency and retention.

First and last purchases are taken per client id and then combined by client name.
Several orders can fall on a client's first (or last) day; the first order is
the one with the smallest ``order_id`` and the last the one with the largest,
compared by code point.  Both are one ``min``/``max`` over a
``struct(date, order_id, total_sum)``, which Spark aggregates partially before
the shuffle, so a client with a huge share of the orders costs no more than one
row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesfold.functions import sqltext
from salesfold.functions.periods import (ALL_HISTORY, DayRange, ceil_day, day_or_days_ago, inclusive_range,
                                         month_start, parse_moment)
from salesfold.functions.rounding import half_even_ratio, percent_half_even
from salesfold.operators.views import orders_per_client_id
from salesfold.sources.store import Store


def first_purchase(store: Store) -> DataFrame:
    """``client, first_purchase, first_order_sum`` over all history."""
    first = F.min(F.struct("date", "order_id", "total_sum")).alias("_first")
    per_id = orders_per_client_id(store, ALL_HISTORY, [first], [])
    return per_id.groupBy("client").agg(F.min("_first").alias("_first")).select(
        "client", F.col("_first.date").alias("first_purchase"),
        F.col("_first.total_sum").alias("first_order_sum"))


def last_purchase(store: Store, period: DayRange = ALL_HISTORY) -> DataFrame:
    """``client, last_purchase, last_sum, orders_count, total_spent`` among orders in ``period``."""
    per_id = orders_per_client_id(store, period, [
        F.max(F.struct("date", "order_id", "total_sum")).alias("_last"),
        F.count("order_id").alias("orders_count"),
        F.sum("total_sum").alias("total_spent")], [])
    return per_id.groupBy("client").agg(
        F.max("_last").alias("_last"), F.sum("orders_count").alias("orders_count"),
        F.sum("total_spent").cast("decimal(24,2)").alias("total_spent"),
    ).select("client", F.col("_last.date").alias("last_purchase"),
             F.col("_last.total_sum").alias("last_sum"), "orders_count", "total_spent")


def new_customers(store: Store, as_of=None, period_days: int | None = 7,
                  date_from=None, date_to=None) -> DataFrame:
    """Clients whose first purchase over all history falls in the period.

    ``client, first_purchase, first_purchase_date, first_order_sum, period_start,
    period_end`` by client.  With a trailing period the labels are the date of
    ``as_of - N days`` and the day before ``as_of``'s date.
    """
    if (date_from is None) != (date_to is None):
        raise ValueError("date_from and date_to must be given together")
    if date_from is not None:
        start, end = day_or_days_ago(date_from, as_of), day_or_days_ago(date_to, as_of)
        period = inclusive_range(start, end)
    else:
        t = parse_moment(as_of)
        days = 7 if period_days is None else int(period_days)
        period = DayRange(ceil_day(t - dt.timedelta(days=days)), ceil_day(t))
        start, end = (t - dt.timedelta(days=days)).date(), t.date() - dt.timedelta(days=1)
    # the lower bound must not reach the scan: earlier orders decide who is new
    firsts = first_purchase(store)
    return (firsts.where(period.test("first_purchase"))
            .select("client", "first_purchase", F.col("first_purchase").alias("first_purchase_date"),
                    "first_order_sum", F.lit(start).alias("period_start"), F.lit(end).alias("period_end"))
            .orderBy("client"))


def new_customers_by_month(store: Store) -> DataFrame:
    """``month, new_clients, first_orders_total`` by month of first purchase."""
    firsts = first_purchase(store)
    return (firsts.groupBy(month_start("first_purchase").alias("month"))
            .agg(F.count("client").alias("new_clients"),
                 F.sum("first_order_sum").alias("first_orders_total"))
            .orderBy("month"))


def inactive_clients(store: Store, as_of, cutoff_days: int = 30, since: DayRange = ALL_HISTORY) -> DataFrame:
    """Clients whose last purchase (among orders in ``since``) is before ``ceil(as_of - cutoff)``.

    ``client, last_purchase, last_sum, orders_count, total_spent, days_inactive``,
    oldest last purchase first.
    """
    t = parse_moment(as_of)
    bound = ceil_day(t - dt.timedelta(days=int(cutoff_days)))
    lasts = last_purchase(store, since)
    return (lasts.where(F.col("last_purchase") < F.lit(bound))
            .withColumn("days_inactive", F.datediff(F.lit(t.date()), F.col("last_purchase")))
            .orderBy("last_purchase", "client"))


def purchase_frequency(store: Store, period: DayRange, min_orders: int = 1) -> DataFrame:
    """``client, orders_count, first_purchase, last_purchase, avg_days_between`` of clients with
    at least ``min_orders`` orders in ``period``; a single order has no gap."""
    per_id = orders_per_client_id(store, period, [
        F.count("*").alias("orders_count"), F.min("date").alias("first_purchase"),
        F.max("date").alias("last_purchase")], [])
    days = F.datediff("last_purchase", "first_purchase")
    return (per_id.groupBy("client")
            .agg(F.sum("orders_count").alias("orders_count"), F.min("first_purchase").alias("first_purchase"),
                 F.max("last_purchase").alias("last_purchase"))
            .where(F.col("orders_count") >= int(min_orders))
            .withColumn("avg_days_between", half_even_ratio(days, F.col("orders_count") - 1).cast("decimal(10,2)")))


def client_retention(store: Store) -> DataFrame:
    """How many clients of each first-purchase month buy in later months, and for how much.

    ``cohort_month, months_since, cohort_clients, active_clients, retention, revenue``;
    months in which no client of the cohort ordered have no row.
    """
    monthly = (orders_per_client_id(store, ALL_HISTORY, [F.sum("total_sum").alias("revenue")],
                                    [month_start("date").alias("month")])
               .groupBy("client", "month").agg(F.sum("revenue").alias("revenue")))
    # a client has one row per month, a cohort one row per later month
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("client")))
    active = cohorts.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_clients"), F.sum("revenue").cast("decimal(24,2)").alias("revenue"))
    first = F.when(F.col("month") == F.col("cohort_month"), F.col("active_clients"))
    return (active.withColumn("cohort_clients", F.max(first).over(Window.partitionBy("cohort_month")))
            .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "cohort_clients", "active_clients",
                    percent_half_even(F.col("active_clients"), F.col("cohort_clients")).cast("decimal(5,2)")
                    .alias("retention"), "revenue"))


# Reference SQL (DuckDB).  "Today" is midnight after the latest stored order date.
_FIRSTS = f"""
SELECT client, date AS first_purchase, total_sum AS first_order_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY client ORDER BY date, order_id) AS rn
  FROM ({sqltext.ORDER_VIEW})) WHERE rn = 1
"""
_LASTS = f"""
SELECT client, last_purchase, last_sum, orders_count, total_spent FROM (
  SELECT client, date AS last_purchase, total_sum AS last_sum,
         count(*) OVER (PARTITION BY client) AS orders_count,
         CAST(sum(total_sum) OVER (PARTITION BY client) AS DECIMAL(24,2)) AS total_spent,
         row_number() OVER (PARTITION BY client ORDER BY date DESC, order_id DESC) AS rn
  FROM ({sqltext.ORDER_VIEW})) WHERE rn = 1
"""
CLIENT_FIRST_PURCHASE_SQL = _FIRSTS
CLIENT_LAST_PURCHASE_SQL = _LASTS
NEW_CUSTOMERS_SQL = f"""
SELECT client, first_purchase, first_purchase AS first_purchase_date, first_order_sum,
       CAST({sqltext.TODAY} - 7 AS DATE) AS period_start, CAST({sqltext.TODAY} - 1 AS DATE) AS period_end
FROM ({_FIRSTS}) WHERE first_purchase >= {sqltext.TODAY} - 7 AND first_purchase < {sqltext.TODAY}
ORDER BY client
"""
NEW_CUSTOMERS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', first_purchase) AS DATE) AS month, count(*) AS new_clients,
       CAST(sum(first_order_sum) AS DECIMAL(24,2)) AS first_orders_total
FROM ({_FIRSTS}) GROUP BY 1 ORDER BY 1
"""
INACTIVE_CLIENTS_SQL = f"""
SELECT *, CAST({sqltext.TODAY} - last_purchase AS INTEGER) AS days_inactive
FROM ({_LASTS}) WHERE last_purchase < {sqltext.TODAY} - 30
ORDER BY last_purchase, client
"""
PURCHASE_FREQUENCY_SQL = f"""
SELECT *, {sqltext.ratio_sql('last_purchase - first_purchase', 'orders_count - 1', out_type='DECIMAL(10,2)')} AS avg_days_between
FROM (SELECT client, count(*) AS orders_count, min(date) AS first_purchase, max(date) AS last_purchase
      FROM ({sqltext.ORDER_VIEW}) WHERE date >= {sqltext.TODAY} - 15 AND date < {sqltext.TODAY} GROUP BY client)
"""
CLIENT_RETENTION_SQL = f"""
WITH orders AS (SELECT client, CAST(date_trunc('month', date) AS DATE) AS month, total_sum FROM ({sqltext.ORDER_VIEW})),
firsts AS (SELECT client, min(month) AS cohort_month FROM orders GROUP BY client),
sizes AS (SELECT cohort_month, count(*) AS cohort_clients FROM firsts GROUP BY cohort_month),
active AS (SELECT f.cohort_month, o.month, count(DISTINCT o.client) AS active_clients, sum(o.total_sum) AS revenue
           FROM orders o JOIN firsts f ON o.client = f.client GROUP BY f.cohort_month, o.month)
SELECT a.cohort_month, CAST(date_diff('month', a.cohort_month, a.month) AS INTEGER) AS months_since, s.cohort_clients,
       a.active_clients, {sqltext.percent_sql('a.active_clients', 's.cohort_clients', 'DECIMAL(5,2)')} AS retention,
       CAST(a.revenue AS DECIMAL(24,2)) AS revenue
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month
"""
