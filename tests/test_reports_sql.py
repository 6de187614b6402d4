"""Report jobs against their reference SQL, run by DuckDB on the same Parquet tables."""

import datetime as dt
import decimal
from functools import partial

import duckdb
import pytest

from salesfold import jobs
from salesfold.operators import changes, lifecycle, order_value, pareto, quality, summaries, views

CASES = {
    "order_view": (jobs.order_view, views.ORDER_VIEW_SQL),
    "line_view": (jobs.line_view, views.LINE_VIEW_SQL),
    "orders_with_lines": (jobs.orders_with_lines, views.ORDERS_WITH_LINES_SQL),
    "revenue_by_client": (jobs.revenue_by_client, pareto.REVENUE_BY_CLIENT_SQL),
    "revenue_by_item": (jobs.revenue_by_item, pareto.REVENUE_BY_ITEM_SQL),
    "abc_clients": (jobs.abc_clients, pareto.ABC_CLIENTS_SQL),
    "abc_clients_exact": (jobs.abc_clients_exact, pareto.ABC_CLIENTS_EXACT_SQL),
    "abc_goods": (jobs.abc_goods, pareto.ABC_GOODS_SQL),
    "abc_goods_exact": (jobs.abc_goods_exact, pareto.ABC_GOODS_EXACT_SQL),
    "average_check_overall": (jobs.average_check_overall, order_value.AVERAGE_CHECK_OVERALL_SQL),
    "average_check_client": (jobs.average_check_client, order_value.AVERAGE_CHECK_CLIENT_SQL),
    "average_check_month": (jobs.average_check_month, order_value.AVERAGE_CHECK_MONTH_SQL),
    "average_check_client_month": (jobs.average_check_client_month, order_value.AVERAGE_CHECK_CLIENT_MONTH_SQL),
    "average_check_fallback": (jobs.average_check_fallback, order_value.AVERAGE_CHECK_FALLBACK_SQL),
    "client_first_purchase": (jobs.client_first_purchase, lifecycle.CLIENT_FIRST_PURCHASE_SQL),
    "client_last_purchase": (jobs.client_last_purchase, lifecycle.CLIENT_LAST_PURCHASE_SQL),
    "new_customers_by_month": (jobs.new_customers_by_month, lifecycle.NEW_CUSTOMERS_BY_MONTH_SQL),
    "inactive_clients": (jobs.inactive_clients, lifecycle.INACTIVE_CLIENTS_SQL),
    "purchase_frequency": (jobs.purchase_frequency, lifecycle.PURCHASE_FREQUENCY_SQL),
    "client_retention": (jobs.client_retention, lifecycle.CLIENT_RETENTION_SQL),
    "declined_goods": (jobs.declined_goods, summaries.DECLINED_GOODS_SQL),
    "total_sales_by_client": (jobs.total_sales_by_client, summaries.TOTAL_SALES_BY_CLIENT_SQL),
    "top_selling_products": (jobs.top_selling_products, summaries.TOP_SELLING_PRODUCTS_SQL),
    "daily_sales": (jobs.daily_sales, summaries.DAILY_SALES_SQL),
    "sample_orders": (partial(jobs.sample_orders, seed=0), summaries.SAMPLE_ORDERS_SQL),
    "sample_orders_with_lines": (partial(jobs.sample_orders_with_lines, seed=0), summaries.SAMPLE_ORDERS_WITH_LINES_SQL),
    "check_constraints": (jobs.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    "namesake_clients": (jobs.namesake_clients, quality.NAMESAKE_CLIENTS_SQL),
    "product_name_variants": (jobs.product_name_variants, quality.PRODUCT_NAME_VARIANTS_SQL),
    "order_total_mismatch": (jobs.order_total_mismatch, quality.ORDER_TOTAL_MISMATCH_SQL),
    "ingest_counts": (jobs.ingest_counts, changes.INGEST_COUNTS_SQL),
    "duplicate_post_deliveries": (jobs.duplicate_post_deliveries, changes.DUPLICATE_POST_DELIVERIES_SQL),
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def db(request, data_root):
    d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["client_registry", "product_catalog", "order_headers", "order_lines", "order_posts"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, db, name):
    d, con = db
    job, sql = CASES[name]
    assert _rows(job(spark, d).collect()) == _rows(con.execute(sql).fetchall())
