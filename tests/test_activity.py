"""Active clients, survival, corridor paths, margin levels and proposed prices."""

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens import jobs
from paylens.plans import activity, activity_sql
from paylens.plans.margin_levels import best_levels
from paylens.sources.tables import Sources
from tests.compare import assert_matches_sql, duck, rows_of

FOLDERS = pytest.mark.parametrize("folder", ["small", "odd"])


@FOLDERS
@pytest.mark.parametrize("name", ["trailing_active_clients", "client_survival_curves"])
def test_report_matches_sql(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, source_dir), source_dir, getattr(activity_sql, f"{name.upper()}_SQL"))


@FOLDERS
def test_price_plans_match_sql(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    con = duck(source_dir)
    con.register("proposals", jobs.workbook_fee_ingest(spark, source_dir).toPandas())
    found = jobs.price_plan_simulation(spark, source_dir)
    relation = con.sql(activity_sql.PRICE_PLAN_SIMULATION_SQL)
    assert found.columns == relation.columns
    assert Counter(map(str, rows_of(found))) == Counter(str(tuple(v.normalize() if hasattr(v, "normalize") else v for v in r)) for r in relation.fetchall())


def test_any_period_counts_each_client_once(spark, small):
    payments = jobs.clean_transactions(spark, small).where("client_id is not null")
    gaps = activity.payment_gaps(payments).cache()
    for first, last in [("2023-01-01", "2024-12-31"), ("2023-12-28", "2024-01-03"), ("2024-02-05", "2024-02-05"), ("2030-01-01", "2030-02-01")]:
        first, last = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
        expected = payments.where(F.col("transaction_date").between(first, last)).select("client_id").distinct().count()
        assert activity.active_clients(gaps, first, last) == expected


def test_survival_of_a_worked_example(spark):
    # Made-up clients: a and b are lost after 61 and 71 days, c after 71, d still pays.
    days = {"a": [0], "b": [0, 10], "c": [5, 15], "d": [0, 40, 90]}
    start = dt.datetime(2022, 1, 1)
    rows = [(f"{c}{n}", c, start + dt.timedelta(n), "EUR", "completed") for c, paid in days.items() for n in paid]
    payments = spark.createDataFrame(rows, "transaction_id string, client_id string, transaction_date timestamp_ntz, send_currency string, status string")
    curve = activity.client_survival_curves(payments, until=dt.date(2022, 4, 30)).orderBy("duration_days").collect()
    assert [(r.duration_days, r.at_risk, r.lost, round(r.survival, 9)) for r in curve] == [(61, 4, 1, 0.75), (71, 3, 2, 0.25)]


@FOLDERS
def test_corridor_paths_equal_all_orders_of_each_client(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    starts = {}
    for p in Sources(spark, source_dir).payments.where("status = 'completed'").collect():
        if None not in (p.client_id, p.transaction_date, p.send_currency, p.receive_currency):
            own, corridor = starts.setdefault(p.client_id, {}), f"{p.send_currency}→{p.receive_currency}"
            own[corridor] = min(own.get(corridor, p.transaction_date), p.transaction_date)
    followed = Counter()
    for own in starts.values():
        steps = sorted((at, corridor) for corridor, at in own.items())
        followed.update(tuple(c for _, c in path) for size in range(1, len(steps) + 1) for path in combinations(steps, size)
                        if all(a[0] < b[0] for a, b in zip(path, path[1:], strict=False)))
    rows = jobs.corridor_adoption_paths(spark, source_dir).collect()
    assert {tuple(r.path): r.clients for r in rows} == {p: n for p, n in followed.items() if 20 * n >= len(starts)}
    assert all(abs(float(r.share_pct) - 100 * r.clients / len(starts)) <= 0.0051 for r in rows)


def cheapest(values, shortest):
    """The cost of the best cut, by trying all cuts."""
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
    inner = range(shortest, len(values) - shortest + 1)
    cuts = ([0, *c, len(values)] for n in range(4) for c in combinations(inner, n))
    return min(sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(c, c[1:], strict=False))
               for c in cuts if all(b - a >= shortest for a, b in zip(c, c[1:], strict=False)))


def test_levels_equal_the_best_of_all_cuts():
    pick = np.random.default_rng(2)
    for shift in (0, 0.5, 2, 10):
        values = pick.normal(size=22) + shift * (np.arange(22) > 8) - shift * (np.arange(22) > 16)
        starts = [*best_levels(values, 5), len(values)]
        penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
        cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(starts, starts[1:], strict=False))
        assert cost == pytest.approx(cheapest(values, 5))
    assert best_levels(np.full(100, 0.3)) == [0] and best_levels(np.zeros(1)) == [0]
    planted = np.repeat([1.0, 1.5, 1.2], [40, 30, 30]) + pick.normal(scale=0.02, size=100)
    assert best_levels(planted) == [0, 40, 70]


@FOLDERS
def test_every_day_lies_in_one_margin_level(spark, request, folder):
    rows = jobs.corridor_margin_shifts(spark, request.getfixturevalue(folder)).orderBy("corridor", "level_start").collect()
    assert rows and all(a.corridor != b.corridor or a.level_end < b.level_start for a, b in zip(rows, rows[1:], strict=False))
    assert all(r.level_start <= r.level_end and r.days >= 1 for r in rows)
