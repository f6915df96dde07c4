"""Joins that Spark has no direct form for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (NULL keys form groups in reports)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])
