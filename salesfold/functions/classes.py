"""ABC (Pareto) classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the cumulative revenue share, in percent, for classes A and B;
# everything above the B bound (or a NULL share) is class C.
CLASS_A_MAX = 80
CLASS_B_MAX = 95


def abc_category(cumulative_share: Column | str) -> Column:
    c = F.col(cumulative_share) if isinstance(cumulative_share, str) else cumulative_share
    return (F.when(c <= CLASS_A_MAX, F.lit("A"))
            .when(c <= CLASS_B_MAX, F.lit("B"))
            .otherwise(F.lit("C")))
