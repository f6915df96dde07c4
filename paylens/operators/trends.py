"""Period-over-period operators over already aggregated rows.

Windows here are partitioned by an entity (client, corridor) whose rows are
one per active period, so a window partition holds at most the number of
periods. Unpartitioned windows are used only over one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.decimals import dec, exact_ratio, round_to
from paylens.operators.joins import join_on_keys


def period_window(order: list[Column], by: list[str] | None = None):
    w = Window.partitionBy(*by) if by else Window
    return w.orderBy(*order)


def prior_value(col: str, order: list[Column], by: list[str] | None = None) -> Column:
    """The previous row's value (calendar gaps are skipped, not filled)."""
    return F.lag(col).over(period_window(order, by))


def growth_pct(current: Column, prior: Column, scale: int = 2, precision: int = 20) -> Column:
    """round((current - prior) * 100 / prior, scale); NULL if prior is NULL or 0."""
    return exact_ratio((current - prior) * dec(100), prior, scale, precision, den_scale=2)


def rolling_mean(col: str, order: list[Column], rows: int = 3, scale: int = 2,
                 precision: int = 38, by: list[str] | None = None) -> Column:
    """Mean of the non-NULL values over this row and up to ``rows - 1`` before it."""
    w = period_window(order, by).rowsBetween(-(rows - 1), 0)
    return exact_ratio(F.sum(col).over(w), F.count(col).over(w), scale, precision, den_scale=0)


def year_to_date(col: str, month: str, scale: int = 2, precision: int = 38) -> Column:
    """Running total within the calendar year; rows with equal month include each other."""
    w = Window.partitionBy(F.year(month)).orderBy(month)
    return round_to(F.sum(col).over(w), scale, precision)


def with_group_total(df: DataFrame, by: list[str], col: str, name: str) -> DataFrame:
    """Attach the per-group sum of ``col`` by aggregating and joining back.

    Unlike a window partitioned by ``by``, the total is computed with a
    map-side partial aggregate, and no group has to fit in one task.
    """
    if not by:
        raise ValueError("with_group_total needs at least one grouping column")
    totals = df.groupBy(*by).agg(F.sum(col).alias(name))
    return join_on_keys(df, totals, by, "left")


def recency_days(date: str, by: list[str], as_of) -> Column:
    """Days from the entity's latest ``date`` over all its rows to ``as_of`` (stamped on every row)."""
    return F.datediff(F.lit(as_of), F.max(date).over(Window.partitionBy(*by)))


def share_of_total(df: DataFrame, by: list[str], col: str, name: str, scale: int = 2,
                   precision: int = 20) -> DataFrame:
    """Add ``name`` = col as a percent of its group's total, NULL for a zero or NULL total."""
    with_total = with_group_total(df, by, col, "_group_total")
    share = exact_ratio(F.col(col) * dec(100), F.col("_group_total"), scale, precision)
    return with_total.withColumn(name, share).drop("_group_total")


def all_period_mean(col: str, by: list[str], scale: int = 8, precision: int = 13) -> Column:
    """Unweighted mean of an entity's per-period values (each period counts once)."""
    w = Window.partitionBy(*by)
    return exact_ratio(F.sum(col).over(w), F.count(col).over(w), scale, precision, den_scale=0)


def sort_by_period(df: DataFrame, month: str = "month_start", *then: Column) -> DataFrame:
    """Ascending month with NULL months last, then any further keys."""
    return df.orderBy(F.col(month).asc_nulls_last(), *then)


def sort_by_period_rank(df: DataFrame, rank: str, month: str = "month_start") -> DataFrame:
    return sort_by_period(df, month, F.col(rank).asc())
