"""SQL text fragments for the reference queries that accompany the reports.

Each report module carries a plain-SQL statement of what it computes, written
for DuckDB over the stored tables registered as views under their own names.
Tests run both and compare.  Decimal division in that dialect goes through
binary floats, so the half-even rounding is stated on whole units here, as in
:mod:`salesfold.functions.rounding`.
"""

from __future__ import annotations


def cents(expr: str, scale: int = 2) -> str:
    """An exact decimal as a whole number of 10^-scale units."""
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"


def half_even_units(n: str, d: str) -> str:
    """``n / d`` for whole numbers, rounded half to even to a whole number."""
    an, ad = f"abs({n})", f"abs({d})"
    q, r = f"({an} // {ad})", f"({an} % {ad})"
    bump = f"(CASE WHEN 2 * {r} > {ad} OR (2 * {r} = {ad} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * ({q} + {bump}) END)"


def ratio_sql(num: str, den: str, scale: int = 2, out_type: str = "DECIMAL(24,2)") -> str:
    """``num / den`` (decimals with two places or integers) rounded half-even to ``scale`` places."""
    n = f"({cents(num)} * {10 ** scale})"
    d = cents(den)
    return f"CAST(CAST({half_even_units(n, d)} AS DECIMAL(38,0)) * CAST(0.{'0' * (scale - 1)}1 AS DECIMAL(10,{scale})) AS {out_type})"


def percent_sql(part: str, whole: str, out_type: str = "DECIMAL(10,2)") -> str:
    """``part * 100 / whole`` rounded half-even to two places."""
    return ratio_sql(f"({part}) * 100", whole, 2, out_type)


# The report's "now": midnight after the latest stored order date.
TODAY = "(SELECT max(date) + 1 FROM order_headers)"

ORDER_VIEW = ("SELECT o.order_id, c.client_name AS client, o.date, o.total_sum, o.price_type "
              "FROM order_headers o JOIN client_registry c ON o.client_id = c.client_id")

LINE_VIEW = ("SELECT c.client_name AS client, o.date, l.order_id, coalesce(l.product_name, l.sku) AS item, "
             "l.total AS line_total FROM order_lines l JOIN order_headers o ON l.order_id = o.order_id "
             "JOIN client_registry c ON o.client_id = c.client_id")


def abc_sql(view: str, key: str, amount: str, cumulative: str, with_avg: bool, days: int = 30) -> str:
    """The ABC report over the trailing ``days`` before :data:`TODAY`."""
    share = percent_sql("total_revenue", "grand")
    if cumulative == "exact":
        running = ("sum(total_revenue) OVER (ORDER BY total_revenue DESC, " + key +
                   " ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
        cum = percent_sql("running", "grand")
        ranked = f"SELECT s.*, {running} AS running FROM s"
        cum_col = f"{cum} AS cumulative_share"
    else:
        ranked = ("SELECT s.*, sum(revenue_share) OVER (ORDER BY total_revenue DESC, " + key +
                  " ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM s")
        cum_col = "CAST(running AS DECIMAL(10,2)) AS cumulative_share"
    avg = (", " + ratio_sql("total_revenue", "orders_count") + " AS avg_order_value") if with_avg else ""
    return f"""
WITH v AS (SELECT * FROM ({view}) WHERE date >= {TODAY} - {days} AND date < {TODAY}),
rev AS (SELECT {key}, CAST(sum({amount}) AS DECIMAL(24,2)) AS total_revenue,
               count(DISTINCT order_id) AS orders_count FROM v GROUP BY {key}),
g AS (SELECT sum(total_revenue) AS grand FROM rev),
s AS (SELECT rev.*, g.grand, {share} AS revenue_share FROM rev, g),
r AS ({ranked}),
c AS (SELECT r.*, {cum_col} FROM r)
SELECT {key}, total_revenue, orders_count, revenue_share, cumulative_share,
       CASE WHEN cumulative_share <= 80 THEN 'A' WHEN cumulative_share <= 95 THEN 'B' ELSE 'C' END AS abc_category
       {avg}
FROM c ORDER BY total_revenue DESC, {key}
"""
