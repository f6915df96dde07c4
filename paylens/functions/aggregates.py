"""Named aggregate expressions used by the period reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.decimals import exact_mean, exact_ratio, dec, round_to


def transaction_count(col: str = "transaction_id", counts: str | None = None) -> Column:
    """Payments in the group (non-NULL ids); ``counts`` names the column that has them where rows are totals."""
    return F.sum(counts) if counts else F.count(col)


def distinct_clients(col: str = "client_id", once: bool = False) -> Column:
    """Exact number of distinct non-NULL clients; ``once`` says that each has one row in the group."""
    return F.count(col) if once else F.count_distinct(col)


def rounded_sum(col: str, scale: int = 2, precision: int = 28) -> Column:
    """Sum of non-NULL values, rounded; NULL when every value is NULL."""
    return round_to(F.sum(col), scale, precision)


def rounded_mean(col: str, scale: int = 4, precision: int = 9, counts: str | None = None) -> Column:
    """Mean of non-NULL values, rounded once; where ``col`` has totals, ``counts`` has the number of values in each."""
    if counts:
        return exact_ratio(F.sum(col), F.sum(counts), scale, precision, den_scale=0)
    return exact_mean(F.col(col), scale, precision)


def last_activity(col: str = "transaction_date") -> Column:
    return F.max(col)


def ratio_of_sums(num: str, den: str, scale: int = 4, precision: int = 20) -> Column:
    """sum(num) as a percent of sum(den), rounded once; NULL for a zero or NULL denominator."""
    return exact_ratio(F.sum(num) * dec(100), F.sum(den), scale, precision)
