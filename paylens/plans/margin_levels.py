"""Days on which the margin earned in a corridor moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.plans.changes import with_dated_prices


def best_levels(values: np.ndarray, shortest: int = 14) -> list[int]:
    """First index of each level in the cheapest cut of a series into levels of at least ``shortest`` values.

    The cost is the sum of squared differences from each level's mean, plus a
    penalty per level that grows with the noise between neighbours. Dynamic
    programming: the best cut of the first n values extends the best cut of
    some shorter start. Of equal costs, the fewest levels win.
    """
    size = len(values)
    if size < 2 * shortest:
        return [0]
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(size)
    centred = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(v)) for v in (centred, centred ** 2))
    equal = 1e-12 * (squares[-1] + penalty)
    cost, levels, before = np.full(size + 1, np.inf), np.zeros(size + 1, int), np.zeros(size + 1, int)
    cost[0] = 0
    for end in range(shortest, size + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(spread, 0) + penalty
        near = np.flatnonzero(total <= total.min() + equal)
        at = near[np.argmin(levels[near])]
        cost[end], levels[end], before[end] = total[at], levels[at] + 1, at
    starts, at = [], size
    while at:
        at = int(before[at])
        starts.append(at)
    return starts[::-1]


def corridor_margin_shifts(clean_txn: DataFrame, history: DataFrame) -> DataFrame:
    """The levels of each corridor's daily mean margin: fee plus the markup in force, in percent.

    Payments are averaged per day first, so a task holds one value per day of a corridor.
    """
    margin = (F.col("processing_fee_pct") + F.col("target_markup_pct")) * 100
    priced = with_dated_prices(clean_txn, history).select("corridor", F.col("transaction_date").alias("day"), margin.alias("margin"))
    days = priced.dropna().groupBy("corridor", "day").agg((F.sum("margin").cast("double") / F.count("margin")).alias("margin"))

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        starts = best_levels(series["margin"].to_numpy())
        level = np.searchsorted(starts, np.arange(len(series)), "right")
        return series.groupby(level).agg(corridor=("corridor", "first"), level_start=("day", "first"), level_end=("day", "last"),
                                         days=("day", "size"), mean_margin_pct=("margin", "mean"))

    return days.groupBy("corridor").applyInPandas(levels, "corridor string, level_start date, level_end date, days int, mean_margin_pct double")
