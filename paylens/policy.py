"""Business constants: conversion rates, thresholds, labels and clocks.

Every operator takes these as parameters; ``DEFAULT`` holds the values the
reports use unless a caller overrides them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# HUF per unit of send currency used to express revenue in HUF; any other
# currency converts at 1.
HUF_RATES = {"EUR": 390, "GBP": 455, "CHF": 435, "PLN": 95, "USD": 362}

# Status labels. The emoji are part of the values: U+2705, U+26A0 U+FE0F,
# U+1F534, U+1F7E1, U+1F7E2, each followed by one space.
ON_TARGET = "✅ On Target"
NEAR_TARGET = "⚠️ Near Target"
BELOW_TARGET = "\U0001f534 Below Target"
CORRIDOR_ABOVE = "✅ Above Target"
CORRIDOR_WITHIN = "⚠️ Within Range"
CORRIDOR_BELOW = "\U0001f534 Below Minimum"
CLIENT_CHURNED = "\U0001f534 Churned"
CLIENT_AT_RISK = "\U0001f7e1 At Risk"
CLIENT_DECLINING = "\U0001f7e1 Declining"
CLIENT_ACTIVE = "\U0001f7e2 Active"

# Per-payment fee position against the scheduled band (no emoji).
MARGIN_ABOVE = "Above Target"
MARGIN_WITHIN = "Within Range"
MARGIN_BELOW = "Below Minimum"

# Corridor key separator: U+2192 RIGHTWARDS ARROW.
CORRIDOR_ARROW = "→"

COMPLETED = "completed"


@dataclass(frozen=True)
class Policy:
    huf_rates: dict = field(default_factory=lambda: dict(HUF_RATES))
    default_rate: int = 1
    completed_status: str = COMPLETED
    near_target_ratio: Decimal = Decimal("0.9")
    corridor_high: Decimal = Decimal("0.35")
    corridor_low: Decimal = Decimal("0.28")
    growth_outlier_limit: Decimal = Decimal("150")
    churn_days: int = 60
    risk_days: int = 30
    decline_pct: Decimal = Decimal("-30")
    top_n: int = 10
    fee_tolerance: Decimal = Decimal("0.005")
    # Clock for recency; tenure uses the run date unless tenure_as_of is set.
    recency_as_of: dt.date = dt.date(2024, 6, 30)
    tenure_as_of: dt.date | None = None


DEFAULT = Policy()
REPORT_AS_OF = dt.date(2024, 6, 30)
