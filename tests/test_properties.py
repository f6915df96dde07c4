"""Property checks of exact rounding and title case against plain-Python definitions."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylens.functions.decimals import exact_ratio
from paylens.functions.text import title_case

MONEY = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


def _round_ratio(n: Decimal, d: Decimal, scale: int):
    """round(n / d, scale) half away from zero, in exact integer arithmetic."""
    if d == 0:
        return None
    a, b = abs(n) * 10 ** scale, abs(d)
    whole = (2 * a + b) // (2 * b)
    sign = -1 if (n < 0) != (d < 0) and whole != 0 else 1
    return (sign * whole / Decimal(10 ** scale)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(MONEY, MONEY), min_size=1, max_size=60))
def test_exact_ratio_matches_decimal_arithmetic(spark, pairs):
    # Add pairs built to land exactly on or next to a rounding tie.
    pairs = pairs + [(Decimal("1.00") + Decimal(k) / 100, Decimal("8.00")) for k in range(-2, 3)]
    df = spark.createDataFrame(pairs, "n decimal(20,2), d decimal(20,2)")
    got = [r[0] for r in df.select(exact_ratio(F.col("n") * F.lit(100), F.col("d"), 2, 20)).collect()]
    for (n, d), g in zip(pairs, got):
        assert g == _round_ratio(n * 100, d, 2), (n, d, g)


WORDS = st.text(alphabet=st.sampled_from(list("abcXYZ áÉőŰ-'_,.3 7")), max_size=25)


def _title(text: str) -> str:
    return re.sub(r"[^\W_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), text)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(WORDS, min_size=1, max_size=40))
def test_title_case_matches_a_plain_definition(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(title_case(F.col("n"))).collect()]
    assert got == [_title(n) for n in names]
