"""Gap-based sequence operators that never put a whole key in one task.

A window ``partitionBy(key).orderBy(ts)`` sorts every row of a key in one
task; one client can hold a large share of all payments. Both operators
here only need the neighbourhood of a row: the predecessor within a time
horizon. Rows are cut into (key, time slice) groups many horizons wide; rows
of a slice's last horizon are also copied to the next slice, where they can
be predecessors. One shuffle thus finds them all. Results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.dates import epoch_micros
from paylens.operators.joins import join_on_keys

HORIZONS = 32  # in a slice: one row in so many is copied, and a busy key is still cut finely


def with_predecessor(df: DataFrame, keys: list[str], ts: str, tiebreak: str, horizon_seconds: int,
                     carry: list[str]) -> DataFrame:
    """Add ``_prev_<c>`` for c in ``carry`` + [ts, tiebreak]: the previous row of the same key
    in (ts, tiebreak) order, filled only when it lies at most ``horizon_seconds`` earlier.
    """
    cols = [ts, tiebreak, *[c for c in carry if c not in (ts, tiebreak)]]
    at, horizon = epoch_micros(F.col(ts)), horizon_seconds * 1_000_000
    width = F.lit(HORIZONS * horizon).cast("bigint")

    def slice_of(micros: Column) -> Column:
        return micros - F.pmod(micros, width)

    rows = df.withColumn("_slice", F.explode_outer(F.sequence(slice_of(at), slice_of(at + horizon), width)))
    w = Window.partitionBy(*keys, "_slice").orderBy(F.col(ts).asc(), F.col(tiebreak).asc())
    rows = rows.withColumns({f"_prev_{c}": F.lag(c).over(w) for c in cols}).where(F.col("_slice").eqNullSafe(slice_of(at)))
    # Exact microseconds: 600.5 s is more than a 600 s horizon.
    near = at - epoch_micros(F.col(f"_prev_{ts}")) <= horizon
    return rows.withColumns({f"_prev_{c}": F.when(near, F.col(f"_prev_{c}")) for c in cols}).drop("_slice")


def sessionize(df: DataFrame, keys: list[str], ts: str, tiebreak: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start``: a new session starts when the gap to the previous row exceeds the gap.

    Starts come from ``with_predecessor``. Each row then takes the latest
    start at or before it: a running maximum within its (key, bucket) slice,
    else the latest start of an earlier bucket, taken from per-bucket
    summaries (one row per key and active bucket).
    """
    rows = with_predecessor(df, keys, ts, tiebreak, gap_seconds, [])
    rows = rows.withColumn("_start", F.when(F.col(f"_prev_{ts}").isNull(), F.col(ts)))
    rows = rows.withColumn("_bucket", F.floor(epoch_micros(F.col(ts)) / (gap_seconds * 1_000_000)).cast("bigint"))
    in_bucket = (Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts), F.col(tiebreak))
                 .rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_run", F.max("_start").over(in_bucket))
    summary = rows.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_bucket", F.max("_bmax").over(before).alias("_carry"))
    rows = join_on_keys(rows, carry, [*keys, "_bucket"], "left")
    return (rows.withColumn("session_start", F.coalesce(F.col("_run"), F.col("_carry")))
            .drop("_start", "_bucket", "_run", "_carry", f"_prev_{ts}", f"_prev_{tiebreak}"))
