"""Running a report by name with parameters given as text.

This is how a chat command, a scheduler or the command line asks for a report:
``run_report(spark, tables_dir, "abc_clients", {"period_days": "60"})``.  Each
report declares the parameters it accepts; an unknown parameter with a value
is an error, while an empty one is ignored.  Text is parsed into dates,
numbers or moments before the report runs, and a malformed value is an error
rather than a silently dropped filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from salesfold import jobs
from salesfold.functions.periods import parse_day, parse_moment


def _int(text: str) -> int:
    return int(str(text).strip())


def _start(text: str):
    t = str(text).strip()
    if t == "year_start":
        return t
    if t.isdigit():
        return int(t)
    return parse_day(t)


def _day(text: str):
    """A date, or a number of days before the report's ``as_of``."""
    t = str(text).strip()
    return int(t) if t.isdigit() else parse_day(text)


def _text(text: str) -> str:
    return str(text)


# Parameter name -> parser of its text.
PARSERS: dict[str, Callable] = {
    "as_of": parse_moment,
    "period_days": _int,
    "cutoff_days": _int,
    "date_from": _day,
    "date_to": _day,
    "start_date": _start,
    "min_orders": _int,
    "dim": _text,
    "n": _int,
    "seed": _text,
    "cumulative": _text,
}


@dataclass(frozen=True)
class Report:
    title: str
    run: Callable[..., DataFrame]
    params: tuple[str, ...]


def _average_check(spark: SparkSession, tables_dir: str, dim=None, **kw) -> DataFrame:
    by_dim = {"overall": jobs.average_check_overall, "client": jobs.average_check_client,
              "month": jobs.average_check_month, "client_month": jobs.average_check_client_month}
    if dim in by_dim:
        return by_dim[dim](spark, tables_dir, **kw)
    return jobs.average_check_fallback(spark, tables_dir, dim=dim, **kw)


REPORTS: dict[str, Report] = {
    "abc_clients": Report("ABC analysis of clients", jobs.abc_clients,
                          ("as_of", "period_days", "date_from", "date_to", "cumulative")),
    "abc_goods": Report("ABC analysis of goods", jobs.abc_goods,
                        ("as_of", "period_days", "date_from", "date_to", "cumulative")),
    "average_check": Report("Average check", _average_check,
                            ("dim", "as_of", "period_days", "date_from", "date_to")),
    "new_customers": Report("New customers", jobs.new_customers,
                            ("as_of", "period_days", "date_from", "date_to")),
    "inactive_clients": Report("Inactive clients", jobs.inactive_clients,
                               ("as_of", "cutoff_days", "start_date")),
    "purchase_frequency": Report("Purchase frequency", jobs.purchase_frequency,
                                 ("min_orders", "as_of", "period_days", "date_from", "date_to")),
    "declined_goods": Report("Goods in decline", jobs.declined_goods,
                             ("as_of", "period_days", "date_from", "date_to")),
    "client_retention": Report("Client retention", jobs.client_retention, ()),
    "daily_sales": Report("Daily sales", jobs.daily_sales, ("date_from", "date_to")),
    "total_sales_by_client": Report("Total sales by client", jobs.total_sales_by_client, ()),
    "top_selling_products": Report("Top selling products", jobs.top_selling_products, ()),
    "sample_orders_with_lines": Report("Sample of orders with lines", jobs.sample_orders_with_lines,
                                       ("start_date", "n", "seed", "as_of")),
}


def parse_params(report: str, params: dict[str, str | None] | None) -> dict:
    """Typed keyword arguments for ``report``; raises on unknown or malformed parameters."""
    if report not in REPORTS:
        raise KeyError(f"unknown report {report!r}; known: {', '.join(sorted(REPORTS))}")
    allowed = REPORTS[report].params
    out = {}
    for key, value in (params or {}).items():
        if value is None or (isinstance(value, str) and value.strip() == ""):
            continue
        if key not in allowed:
            raise ValueError(f"report {report!r} takes no parameter {key!r}; it takes {', '.join(allowed)}")
        try:
            out[key] = PARSERS[key](value)
        except (ValueError, TypeError) as e:
            raise ValueError(f"bad value {value!r} for {key}: {e}") from None
    return out


def run_report(spark: SparkSession, tables_dir: str, report: str = "abc_clients",
               params: dict[str, str | None] | None = None) -> DataFrame:
    """Run ``report`` over the store under ``tables_dir`` with text ``params``."""
    return REPORTS[report].run(spark, tables_dir, **parse_params(report, params))

