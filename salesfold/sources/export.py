"""Labelled report exports.

A report is written under ``<out_root>/<report>/<report>_<YYYYMMDD_HHMM>`` with
display labels as column names (a column without a label keeps its name),
timestamps cut to dates and fractional numbers at two decimals, as the sales
team's spreadsheets show them.  The files are written in parallel by Spark, as
CSV with a header or as Parquet.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Display labels of report columns.
LABELS = {
    "client": "Client",
    "item": "Item",
    "total_revenue": "Revenue",
    "orders_count": "Orders",
    "revenue_share": "Share, %",
    "cumulative_share": "Cumulative share, %",
    "abc_category": "ABC class",
    "avg_order_value": "Average order value",
    "dimension": "Dimension",
    "avg_check": "Average check",
    "orders": "Orders",
    "revenue": "Revenue",
    "month": "Month",
    "note": "Note",
    "first_purchase": "First purchase",
    "first_purchase_date": "First purchase date",
    "first_order_sum": "First order amount",
    "period_start": "Period start",
    "period_end": "Period end",
    "last_purchase": "Last purchase",
    "last_sum": "Last order amount",
    "total_spent": "Total spent",
    "days_inactive": "Days inactive",
    "date": "Date",
    "order_count": "Orders",
    "daily_total": "Revenue",
    "client_name": "Client",
    "total_sales": "Total sales",
    "product_name": "Product",
    "total_quantity": "Quantity",
}


def default_name(report: str, run_time: dt.datetime | None = None) -> str:
    t = run_time or dt.datetime.now()
    return f"{report}_{t:%Y%m%d_%H%M}"


def labelled(df: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Columns renamed to labels, timestamps as dates, fractional numbers at two places."""
    labels = LABELS if labels is None else labels
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.to_date(c)
        elif isinstance(f.dataType, T.DecimalType) and f.dataType.scale != 2:
            c = F.bround(c, 2).cast(T.DecimalType(min(38, f.dataType.precision - f.dataType.scale + 2), 2))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.bround(c, 2)
        cols.append(c.alias(labels.get(f.name, f.name)))
    return df.select(cols)


def export_report(df: DataFrame, out_root: str, report: str, run_time: dt.datetime | None = None,
                  fmt: str = "csv", labels: dict[str, str] | None = None) -> str:
    """Write ``df`` as a labelled dataset; returns the folder written."""
    path = os.path.join(out_root, report, default_name(report, run_time))
    writer = labelled(df, labels).write.mode("errorifexists")
    if fmt == "csv":
        # names keep their outer white space
        writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
    return path
