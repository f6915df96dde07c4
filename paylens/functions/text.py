"""Text helpers for company names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_WORD = r"[\p{L}\p{N}]+"
_RUNS = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def title_case(col: Column) -> Column:
    """Capitalise every maximal run of letters and digits, lower-case the rest of it.

    Other characters, including spaces, stay as they are, so
    ``smith-jones LLC`` becomes ``Smith-Jones Llc``. NULL stays NULL.
    Runs entirely on the JVM (regex split, transform, join).
    """
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    fixed = F.transform(
        runs,
        lambda run: F.when(run.rlike("^" + _WORD + "$"),
                           F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))))
        .otherwise(run))
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(fixed, ""))


def name_key_text(value: str | None) -> str | None:
    """Matching key of a company name: NFC, trimmed, inner spaces collapsed, case-folded."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).casefold()


@pandas_udf(StringType())
def _name_key_batch(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")


def name_key(col: Column) -> Column:
    """Column form of ``name_key_text`` (Arrow-batched; Spark has no NFC or case folding)."""
    return _name_key_batch(col)
