"""A hand-made ledger with expected values worked out by hand (all rows made up for the test)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from paylens.plans import marts, silver, staging
from paylens.schemas import CLIENT_ACCOUNTS, FEE_SCHEDULE, PAYMENTS, REVENUE_TARGETS

AS_OF = dt.date(2024, 6, 30)


@pytest.fixture(scope="module")
def ledger(spark):
    clients = spark.createDataFrame([
        ("C1", "smith-jones LLC", "Hungary", "SME", dt.date(2023, 1, 1)),
        ("C2", "o'neil, 3M co", "Germany", "MID", dt.date(2023, 3, 15)),
        ("C3", "ÁRVÍZ_tűrő kft.", "Austria", "ENTERPRISE", dt.date(2023, 6, 30)),
        ("C4", None, "Poland", "SME", dt.date(2023, 2, 1)),
    ], CLIENT_ACCOUNTS)

    def pay(i, client, ts, ccy, amount, fee, status="completed"):
        amount = D(amount)
        return (f"T{i}", client, ts, ccy, "HUF", amount, amount, D("1.000000"), D(fee), status)

    payments = spark.createDataFrame([
        pay(1, "C1", dt.datetime(2023, 12, 31, 23, 59), "EUR", "10000", "0.0030"),
        pay(2, "C1", dt.datetime(2024, 1, 15, 9), "EUR", "30000", "0.0035"),
        pay(3, "C2", dt.datetime(2024, 1, 20, 9), "GBP", "25000", "0.0022"),
        pay(4, "C2", dt.datetime(2024, 4, 30, 9), "PLN", "1001", "0.0050"),
        pay(5, "C3", dt.datetime(2024, 5, 1, 9), "CHF", "2000", "0.0130"),
        pay(6, "C4", dt.datetime(2024, 5, 31, 9), "USD", "1000", "0.0160"),
        pay(7, "C1", dt.datetime(2024, 6, 10, 9), "EUR", "5000", "0.0028"),
        pay(8, "C9", dt.datetime(2024, 6, 11, 9), "SEK", "4000", "0.0020"),
        pay(9, "C2", dt.datetime(2024, 6, 20, 9), "EUR", "7000", "0.0030", "failed"),
        pay(10, "C3", dt.datetime(2024, 6, 21, 9), "CHF", "2000", "0.0030", "refunded"),
    ], PAYMENTS)
    fees = spark.createDataFrame([(f"{c}→HUF", t, t - 0.005, t + 0.005) for c, t in
                                  [("EUR", 0.015), ("GBP", 0.020), ("CHF", 0.018), ("PLN", 0.012), ("USD", 0.016)]],
                                 FEE_SCHEDULE)
    targets = spark.createDataFrame([("2023-12", 70200.0), ("2024-01", 500000.0), ("2024-02", 100000.0),
                                     ("2024-04", 0.0), ("2024-06", 100000.0)], REVENUE_TARGETS)
    clean_cli = staging.clean_clients(clients, AS_OF)
    priced = silver.priced_payments(staging.clean_transactions(payments), staging.clean_fee_schedule(fees))
    return {"clients": clean_cli, "priced": priced, "targets": staging.clean_targets(targets)}


def test_clean_clients(ledger):
    got = {r.client_id: (r.company_name, r.days_as_client) for r in ledger["clients"].collect()}
    assert got == {"C1": ("Smith-Jones Llc", 546), "C2": ("O'Neil, 3m Co", 473), "C3": ("Árvíz_Tűrő Kft.", 366),
                   "C4": (None, 515)}


def test_priced_payments(ledger):
    got = {r.transaction_id: (r.fee_revenue, r.fx_revenue, r.total_revenue, r.total_revenue_huf, r.margin_status)
           for r in ledger["priced"].collect()}
    B, W, A = "Below Minimum", "Within Range", "Above Target"
    assert got == {
        "T1": (D("30.00"), D("150.00"), D("180.00"), D("70200.00"), B),
        "T2": (D("105.00"), D("450.00"), D("555.00"), D("216450.00"), B),
        "T3": (D("55.00"), D("500.00"), D("555.00"), D("252525.00"), B),
        "T4": (D("5.01"), D("12.01"), D("17.02"), D("1617.09"), B),
        "T5": (D("26.00"), D("36.00"), D("62.00"), D("26970.00"), W),
        "T6": (D("16.00"), D("16.00"), D("32.00"), D("11584.00"), A),
        "T7": (D("14.00"), D("75.00"), D("89.00"), D("34710.00"), B),
        "T8": (D("8.00"), None, None, None, B),
    }


def test_executive_summary(ledger):
    summary = silver.monthly_summary(ledger["priced"], ledger["targets"])
    got = [(r.year_month, r.transaction_count, r.total_volume, r.total_revenue, r.target_achievement_pct,
            r.target_status, r.revenue_mom_pct, r.volume_mom_pct, r.revenue_3m_avg, r.ytd_revenue)
           for r in marts.executive_summary(summary).orderBy("month_start").collect()]
    assert got == [
        ("2023-12", 1, D("10000.00"), D("70200.00"), D("100.00"), "✅ On Target", None, None, D("70200.00"),
         D("70200.00")),
        ("2024-01", 2, D("55000.00"), D("468975.00"), D("93.80"), "⚠️ Near Target", D("568.06"), D("450.00"),
         D("269587.50"), D("468975.00")),
        ("2024-04", 1, D("1001.00"), D("1617.09"), None, "✅ On Target", D("-99.66"), D("-98.18"),
         D("180264.03"), D("470592.09")),
        ("2024-05", 2, D("3000.00"), D("38554.00"), None, "\U0001f534 Below Target", D("2284.16"), D("199.70"),
         D("169715.36"), D("509146.09")),
        ("2024-06", 2, D("9000.00"), D("34710.00"), D("34.71"), "\U0001f534 Below Target", D("-9.97"), D("200.00"),
         D("24960.36"), D("543856.09")),
    ]


def test_corridor_performance(ledger):
    got = {(r.year_month, r.corridor): (r.total_revenue, r.avg_fx_margin_pct, r.revenue_margin_pct,
                                        r.corridor_health, r.revenue_rank, r.corridor_avg_margin_all_months)
           for r in marts.corridor_performance(ledger["priced"]).collect()}
    within, above, below = "⚠️ Within Range", "✅ Above Target", "\U0001f534 Below Minimum"
    assert got == {
        ("2023-12", "EUR→HUF"): (D("180.00"), D("0.3000"), D("1.8000"), within, 1, D("0.31000000")),
        ("2024-01", "EUR→HUF"): (D("555.00"), D("0.3500"), D("1.8500"), above, 1, D("0.31000000")),
        ("2024-01", "GBP→HUF"): (D("555.00"), D("0.2200"), D("2.2200"), below, 1, D("0.22000000")),
        ("2024-04", "PLN→HUF"): (D("17.02"), D("0.5000"), D("1.7003"), above, 1, D("0.50000000")),
        ("2024-05", "CHF→HUF"): (D("62.00"), D("1.3000"), D("3.1000"), above, 1, D("1.30000000")),
        ("2024-05", "USD→HUF"): (D("32.00"), D("1.6000"), D("3.2000"), above, 2, D("1.60000000")),
        ("2024-06", "SEK→HUF"): (None, D("0.2000"), None, below, 1, D("0.20000000")),
        ("2024-06", "EUR→HUF"): (D("89.00"), D("0.2800"), D("1.7800"), within, 2, D("0.31000000")),
    }


def test_client_performance(ledger):
    rows = marts.client_performance(ledger["priced"], ledger["clients"], AS_OF).collect()
    got = {(r.year_month, r.client_id): (r.total_revenue, r.prior_month_revenue, r.monthly_revenue_rank,
                                         r.days_since_last_txn, r.revenue_share_pct, r.client_revenue_mom_pct,
                                         r.client_health, r.is_top_10_client) for r in rows}
    active, churned, risk, declining = "\U0001f7e2 Active", "\U0001f534 Churned", "\U0001f7e1 At Risk", \
        "\U0001f7e1 Declining"
    assert got == {
        ("2023-12", "C1"): (D("180.00"), None, 1, 20, D("100.00"), None, active, True),
        ("2024-01", "C1"): (D("555.00"), D("180.00"), 1, 20, D("50.00"), None, active, True),
        ("2024-01", "C2"): (D("555.00"), None, 1, 61, D("50.00"), None, churned, True),
        ("2024-04", "C2"): (D("17.02"), D("555.00"), 1, 61, D("100.00"), D("-96.93"), churned, True),
        ("2024-05", "C3"): (D("62.00"), None, 1, 60, D("65.96"), None, risk, True),
        ("2024-05", "C4"): (D("32.00"), None, 2, 30, D("34.04"), None, active, True),
        ("2024-06", "C9"): (None, None, 1, 19, None, None, active, True),
        ("2024-06", "C1"): (D("89.00"), D("555.00"), 2, 20, D("100.00"), D("-83.96"), declining, True),
    }
