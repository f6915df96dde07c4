"""Churn prediction judged on past months: what a model would have said, beside what clients then did."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.plans.staging import completed_filter
from paylens.session import ensure_checkpoint_dir

CUTOFFS = (dt.date(2022, 7, 31), dt.date(2022, 8, 31), dt.date(2022, 9, 30), dt.date(2022, 10, 31))
FEATURES = ["silence", "usual_gap", "silence_ratio", "slowdown", "days_30", "days_60", "days_180"]


def month_ends(last: dt.date, months: int) -> list[dt.date]:
    """The month ends up to ``last``, oldest first."""
    found = [last]
    while len(found) < months:
        found.append(found[-1].replace(day=1) - dt.timedelta(days=1))
    return found[::-1]


def payment_days(payments: DataFrame) -> DataFrame:
    """Each client's distinct payment days in order: at most one entry per calendar day."""
    days = completed_filter(payments).select("client_id", F.col("transaction_date").cast("date").alias("day"))
    return days.dropna().groupBy("client_id").agg(F.sort_array(F.collect_set("day")).alias("days"))


def activity_snapshots(days: DataFrame, dates: list[dt.date], horizon_days: int = 60) -> DataFrame:
    """One row per date and client that paid in the ``horizon_days`` before it.

    The features look back from the date; ``lapsed`` says whether no payment
    followed within the horizon.
    """
    def since(window: int) -> Column:
        return F.size(F.filter("past", lambda d: d > F.date_sub("cutoff", window))).cast("double")

    dated = days.select("client_id", "days", F.explode(F.array(*map(F.lit, dates))).alias("cutoff"))
    past = dated.withColumn("past", F.filter("days", lambda d: d <= F.col("cutoff"))).where(F.size("past") > 0)
    n, last = F.size("past"), F.element_at("past", -1)
    recent = F.least(n, F.lit(4))
    past = past.withColumns({
        "last_payment_date": last,
        "_silence": F.datediff("cutoff", last) + 1.0,
        "_gap": F.datediff(last, F.element_at("past", 1)) / F.greatest(n - 1, F.lit(1)) + 1.0,
        "_recent_gap": F.datediff(last, F.element_at("past", -recent)) / F.greatest(recent - 1, F.lit(1)) + 1.0,
        "lapsed": ~F.exists("days", lambda d: (d > F.col("cutoff")) & (d <= F.date_add("cutoff", horizon_days)))})
    return past.where(F.col("last_payment_date") > F.date_sub("cutoff", horizon_days)).select(
        "cutoff", "client_id", "last_payment_date", "lapsed",
        F.log("_silence").alias("silence"), F.log("_gap").alias("usual_gap"),
        F.log(F.col("_silence") / F.col("_gap")).alias("silence_ratio"),
        F.log(F.col("_recent_gap") / F.col("_gap")).alias("slowdown"),
        F.log1p(since(30)).alias("days_30"), F.log1p(since(60)).alias("days_60"), F.log1p(since(180)).alias("days_180"))


def churn_model_backtest(payments: DataFrame, cutoffs: tuple[dt.date, ...] = CUTOFFS, horizon_days: int = 60,
                         history_months: int = 18) -> DataFrame:
    """Clients active at each cutoff with a lapse score, and whether they lapsed.

    A cutoff's model learns from those of its last ``history_months`` month ends
    whose horizon had passed by then, so no score rests on later payments.
    """
    ensure_checkpoint_dir(payments.sparkSession)
    dates = sorted({day for cutoff in cutoffs for day in month_ends(cutoff, history_months)})
    snapshots = activity_snapshots(payment_days(payments), dates, horizon_days).checkpoint()
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="_raw"), StandardScaler(inputCol="_raw", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]

    def scored(cutoff: dt.date) -> DataFrame:
        known = snapshots.where((F.col("cutoff") >= F.lit(month_ends(cutoff, history_months)[0]))
                                & (F.date_add("cutoff", horizon_days) <= F.lit(cutoff)))
        model = Pipeline(stages=stages).fit(known.withColumn("label", F.col("lapsed").cast("double")))
        # Summation order moves the last digits of a fit; six places stay the same.
        score = F.round(vector_to_array("probability")[1], 6)
        return model.transform(snapshots.where(F.col("cutoff") == F.lit(cutoff))).select(
            "cutoff", "client_id", "last_payment_date", "lapsed", score.alias("lapse_score"))

    return reduce(DataFrame.unionByName, map(scored, cutoffs))
