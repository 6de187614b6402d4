"""Plan shape: filters reach the scan, no row-at-a-time Python in the reports."""

from salesfold import jobs
from salesfold.functions.periods import report_period
from salesfold.jobs import latest_as_of
from salesfold.operators import pareto
from salesfold.sources.store import read_store


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_is_pushed_to_the_scan(spark, sf001):
    store = read_store(spark, sf001)
    period = report_period(latest_as_of(store), 30)
    plan = _plan(pareto.revenue_by_client(store, period))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan.replace("*", "")


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.revenue_by_client(spark, sf001))
    assert "ReadSchema: struct<order_id:string,client_id:string,total_sum:decimal(14,2)>" in plan


def test_client_reports_aggregate_before_they_join_names(spark, sf001):
    for job in (jobs.average_check_client, jobs.average_check_month, jobs.client_first_purchase,
                jobs.inactive_clients, jobs.revenue_by_client, jobs.average_check_overall):
        below_join = _plan(job(spark, sf001)).split("HashJoin", 1)[-1]
        assert "HashAggregate(keys=[client_id#" in below_join or "SortAggregate(key=[client_id#" in below_join


def test_reports_have_no_python_udf(spark, sf001):
    for job in (jobs.abc_clients, jobs.abc_goods, jobs.average_check_client, jobs.new_customers,
                jobs.inactive_clients, jobs.daily_sales, jobs.client_last_purchase):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
