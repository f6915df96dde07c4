"""Boundary cases of single operators, and every model on empty input (rows made up for the test)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from paylens.functions import labels, pricing
from paylens.plans import marts, silver, staging
from paylens.schemas import CLIENT_ACCOUNTS, FEE_SCHEDULE, PAYMENTS, REVENUE_TARGETS


def test_completed_filter_is_exact(spark):
    rows = [(f"T{i}", s) for i, s in enumerate(["completed", "Completed", None, " completed", "failed"])]
    df = spark.createDataFrame(rows, "transaction_id string, status string")
    assert [r[0] for r in staging.completed_filter(df).collect()] == ["T0"]


def test_label_boundaries(spark):
    df = spark.createDataFrame([(D("90.00"), D("100.00")), (D("89.99"), D("100.00")), (D("5.00"), D("0.00")),
                                (D("5.00"), None)], "a decimal(20,2), t decimal(20,2)")
    got = [r[0] for r in df.select(labels.target_status(F.col("a"), F.col("t"))).collect()]
    assert got == ["⚠️ Near Target", "\U0001f534 Below Target", "✅ On Target", "\U0001f534 Below Target"]
    pct = spark.createDataFrame([(D("150.00"),), (D("150.01"),), (D("-150.01"),), (None,)], "p decimal(20,2)")
    assert [r[0] for r in pct.select(labels.outlier_mask(F.col("p"))).collect()] == [D("150.00"), None, None, None]
    health = spark.createDataFrame([(10, D("-30.00")), (10, D("-30.01")), (31, None), (61, D("5")), (30, None)],
                                   "d int, g decimal(20,2)")
    assert [r[0] for r in health.select(labels.client_health(F.col("d"), F.col("g"))).collect()] == [
        "\U0001f7e2 Active", "\U0001f7e1 Declining", "\U0001f7e1 At Risk", "\U0001f534 Churned", "\U0001f7e2 Active"]


def test_corridor_key_and_conversion_fallback(spark):
    df = spark.createDataFrame([("EUR", "HUF"), (None, "HUF"), ("CZK", "HUF")], "s string, r string")
    got = df.select(pricing.corridor_key(F.col("s"), F.col("r")), pricing.huf_factor(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("EUR→HUF", D("390.0000")), (None, D("1.0000")), ("CZK→HUF", D("1.0000"))]


def _ledger(spark, rows):
    payments = spark.createDataFrame(rows, PAYMENTS)
    clients = spark.createDataFrame([(f"C{i:02d}", f"client {i}", "Hungary", "SME", dt.date(2023, 1, 1))
                                     for i in range(12)], CLIENT_ACCOUNTS)
    fees = spark.createDataFrame([("EUR→HUF", 0.015, 0.01, 0.02), ("EUR→HUF", 0.015, 0.01, 0.02)], FEE_SCHEDULE)
    targets = spark.createDataFrame([("2024-01", 1.0), ("2024-1", 2.0)], REVENUE_TARGETS)
    priced = silver.priced_payments(staging.clean_transactions(payments), staging.clean_fee_schedule(fees))
    return priced, staging.clean_clients(clients, dt.date(2024, 6, 30)), staging.clean_targets(targets)


def test_ties_at_tenth_place_flag_eleven_clients(spark):
    amounts = [1200, 1100, 1000, 900, 800, 700, 600, 500, 400, 300, 300, 100]
    rows = [(f"T{i}", f"C{i:02d}", dt.datetime(2024, 1, 10), "EUR", "HUF", D(a), D(a), D("1"), D("0.001"),
             "completed") for i, a in enumerate(amounts)]
    priced, clients, _ = _ledger(spark, rows)
    got = marts.client_performance(priced, clients).orderBy("monthly_revenue_rank", "client_id").collect()
    # The corridor is scheduled twice, so every payment counts twice; ranks are unaffected.
    assert [r.monthly_revenue_rank for r in got] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10, 12]
    assert sum(r.is_top_10_client for r in got) == 11 and got[-1].transaction_count == 2


def test_repeated_lookups_double_rows(spark):
    rows = [("T1", "C00", dt.datetime(2024, 1, 10), "EUR", "HUF", D(100), D(100), D(1), D("0.001"), "completed")]
    priced, _, targets = _ledger(spark, rows)
    assert priced.count() == 2
    summary = silver.monthly_summary(priced, targets)
    assert sorted(r.revenue_target_huf for r in summary.collect()) == [D("1.00"), D("2.00")]
    assert {r.transaction_count for r in summary.collect()} == {2}


def test_totals_per_client_give_the_figures_of_their_payments(spark):
    rows = [(f"T{i}" if i % 7 else None, f"C{i % 5:02d}" if i % 11 else None, dt.datetime(2024, 1 + i % 2, 1 + i % 28) if i % 13 else None,
             "EUR", "HUF" if i % 3 else "USD", D(i * 37) / 100, D(i), D(1), D(i % 17) / 1000 if i % 10 else None, "completed") for i in range(200)]
    priced, clients, targets = _ledger(spark, rows)
    totals = silver.client_totals(priced)
    months = silver.client_totals(totals, ["month_start"])
    assert months.count() < totals.count() < priced.count()
    for built, again in [(silver.monthly_summary(priced, targets), silver.monthly_summary(months, targets)),
                         (marts.corridor_performance(priced), marts.corridor_performance(totals)),
                         (marts.client_performance(priced, clients), marts.client_performance(months, clients))]:
        assert sorted(map(str, built.collect())) == sorted(map(str, again.collect()))


def test_every_model_runs_on_empty_input(spark):
    priced, clients, targets = _ledger(spark, [])
    summary = silver.monthly_summary(priced, targets)
    outputs = {
        "enriched": silver.enriched_transactions(priced, clients),
        "summary": summary,
        "executive": marts.executive_summary(summary),
        "corridor": marts.corridor_performance(priced),
        "client": marts.client_performance(priced, clients),
    }
    for name, df in outputs.items():
        assert df.count() == 0, name
        assert len(df.columns) > 5, name
