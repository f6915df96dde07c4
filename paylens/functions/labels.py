"""Classifiers and guarded ratios used by the marts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens import policy as P
from paylens.functions.decimals import dec, exact_ratio


def target_achievement(actual: Column, target: Column) -> Column:
    """Actual as a percent of target, 2 places; NULL for a zero or missing target."""
    return exact_ratio(actual * dec(100), target, 2, 20, den_scale=2)


def target_status(actual: Column, target: Column, near: Decimal = P.DEFAULT.near_target_ratio) -> Column:
    return (F.when(actual >= target, F.lit(P.ON_TARGET))
            .when(actual >= target * dec(near), F.lit(P.NEAR_TARGET))
            .otherwise(F.lit(P.BELOW_TARGET)))


def corridor_health(margin_sum: Column, margin_count: Column,
                    high: Decimal = P.DEFAULT.corridor_high,
                    low: Decimal = P.DEFAULT.corridor_low) -> Column:
    """Label from the unrounded mean margin, compared as sum >= threshold * count."""
    return (F.when(margin_sum >= dec(high) * margin_count, F.lit(P.CORRIDOR_ABOVE))
            .when(margin_sum >= dec(low) * margin_count, F.lit(P.CORRIDOR_WITHIN))
            .otherwise(F.lit(P.CORRIDOR_BELOW)))


def outlier_mask(pct: Column, limit: Decimal = P.DEFAULT.growth_outlier_limit) -> Column:
    """NULL when |pct| exceeds the limit; the limit itself is kept."""
    return F.when(F.abs(pct) <= dec(limit), pct)


def client_health(days: Column, growth: Column, churn: int = P.DEFAULT.churn_days,
                  risk: int = P.DEFAULT.risk_days,
                  decline: Decimal = P.DEFAULT.decline_pct) -> Column:
    return (F.when(days > churn, F.lit(P.CLIENT_CHURNED))
            .when(days > risk, F.lit(P.CLIENT_AT_RISK))
            .when(growth < dec(decline), F.lit(P.CLIENT_DECLINING))
            .otherwise(F.lit(P.CLIENT_ACTIVE)))


def top_n_flag(rank: Column, n: int = P.DEFAULT.top_n) -> Column:
    return F.coalesce(rank <= n, F.lit(False))
