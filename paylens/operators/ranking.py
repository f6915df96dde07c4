"""Exact ``rank()`` within large groups without putting a group in one task.

A plain ``rank().over(partitionBy(g).orderBy(v))`` sorts each group in a
single task. Here the distinct values of each group are counted first
(map-side combine absorbs repeated values), cut into value ranges at
approximate quantiles, and ranked within each (group, range) slice; the
slice offsets come from a small per-group prefix sum. Equal values always
land in the same slice, so ties share a rank and leave gaps exactly as
``rank()`` does. The result is joined back on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.joins import join_on_keys


def rank_within(df: DataFrame, by: list[str], value: str, name: str = "rank", *,
                descending: bool = True, nulls_first: bool = True,
                slices: int = 64, accuracy: int = 10_000) -> DataFrame:
    """Add ``name`` = rank of ``value`` within ``by`` (ties share a rank, gaps follow).

    No group is sorted in one task. Pass an input that is cheap to read
    several times (an aggregate, a checkpoint).
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / slices for i in range(1, slices)]
    bounds = (counts.where(F.col(value).isNotNull())
              .groupBy(*by)
              .agg(F.percentile_approx(value, probs, accuracy).alias("_bounds")))
    keyed = join_on_keys(counts, bounds, by, "left")
    if descending:
        position = F.size(F.filter("_bounds", lambda b: b > F.col(value)))
    else:
        position = F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    null_slice = -1 if nulls_first else slices + 1
    keyed = keyed.withColumn(
        "_slice", F.when(F.col(value).isNull(), F.lit(null_slice))
        .otherwise(F.coalesce(position, F.lit(0)))).drop("_bounds")

    slice_sizes = keyed.groupBy(*by, "_slice").agg(F.sum("_n").alias("_slice_n"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_sizes.withColumn("_offset", F.coalesce(F.sum("_slice_n").over(before), F.lit(0)))

    order = F.col(value).desc() if descending else F.col(value).asc()
    local = Window.partitionBy(*by, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*by, value]
    ranked = (join_on_keys(keyed, offsets.drop("_slice_n"), [*by, "_slice"], "inner")
              .select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)],
                      (F.col("_offset") + F.coalesce(F.sum("_n").over(local), F.lit(0)) + 1)
                      .cast("int").alias(name)))
    cond = [df[c].eqNullSafe(ranked[f"_key{i}"]) for i, c in enumerate(keys)]
    return df.join(ranked, cond, "left").drop(*[f"_key{i}" for i in range(len(keys))])


def lower_median(df: DataFrame, by: list[str], value: str, name: str = "median", *,
                 slices: int = 64, accuracy: int = 10_000) -> DataFrame:
    """Per group, the non-NULL ``value`` at ascending rank ceil(n / 2) (the lower median).

    Values are counted first, so repeated values collapse before any sort.
    They are cut into quantile slices, the slice holding the median rank is
    found from slice totals, and only that slice is sorted.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / slices for i in range(1, slices)]
    bounds = counts.groupBy(*by).agg(F.percentile_approx(value, probs, accuracy).alias("_bounds"))
    counts = join_on_keys(counts, bounds, by, "left").withColumn(
        "_slice", F.size(F.filter("_bounds", lambda b: b < F.col(value)))).drop("_bounds")
    totals = counts.groupBy(*by, "_slice").agg(F.sum("_n").alias("_slice_n"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("*", F.coalesce(F.sum("_slice_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_slice_n").over(Window.partitionBy(*by)).alias("_total"))
    target = F.ceil(F.col("_total") / 2)
    chosen = totals.where((F.col("_offset") < target) & (target <= F.col("_offset") + F.col("_slice_n")))
    counts = join_on_keys(counts, chosen.select(*by, "_slice", "_offset", "_total"), [*by, "_slice"], "inner")
    part = [*by, "_slice"]
    upto = Window.partitionBy(*part).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("*", (F.col("_offset") + F.sum("_n").over(upto)).alias("_cum"))
    return (cum.where(F.col("_cum") >= F.ceil(F.col("_total") / 2))
            .groupBy(*by).agg(F.min(value).alias(name)))
