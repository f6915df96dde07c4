"""Client register: its versions over time, and names that are nearly the same."""

import datetime as dt
import random
from itertools import combinations

import pytest

from paylens import jobs
from paylens.functions.text import name_key_text
from paylens.plans.client_history import ClientHistory, payments_per_version
from paylens.session import run_folder
from paylens.sources.tables import Sources


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def near(names):
    """All pairs within a tenth of the shorter name, by comparing every pair."""
    return {(a, b, d) for a, b in combinations(sorted(set(names)), 2)
            if abs(len(a) - len(b)) <= min(len(a), len(b)) // 10 and (d := edit_distance(a, b)) <= min(len(a), len(b)) // 10}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_misspelled_registrations(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    ids = {}
    for client in Sources(spark, source_dir).client_accounts.where("company_name is not null").collect():
        ids.setdefault(name_key_text(client.company_name), []).append(client.client_id)
    found = {(r.name_a, r.name_b, r.edits, *r.client_ids_a, None, *r.client_ids_b) for r in jobs.misspelled_registrations(spark, source_dir).collect()}
    assert found == {(a, b, d, *sorted(ids[a]), None, *sorted(ids[b])) for a, b, d in near(ids)}


def test_versions_follow_the_snapshots(spark):
    history = ClientHistory(spark, run_folder(spark, "history-test"))
    assert history.versions().collect() == []
    days = [dt.date(2024, n, 1) for n in range(1, 6)]
    # Made-up registers: b joins later, c leaves, a changes twice and d loses its segment.
    registers = [{"a": "SME", "c": "MID", "d": "MID"}, {"a": "SME", "b": "SME", "c": "MID", "d": None}, {"a": "MID", "b": "SME", "d": None},
                 {"a": "MID", "b": "SME", "d": None}, {"a": "SME", "b": "SME", "d": "MID"}]

    def load(n):
        history.add_snapshot(days[n], spark.createDataFrame([(c, s, 1) for c, s in registers[n].items()], "client_id string, segment string, rank int"))

    expected = {("a", "SME", 1, 3), ("a", "MID", 3, 5), ("a", "SME", 5, None), ("b", "SME", 2, None), ("c", "MID", 1, None),
                ("d", "MID", 1, 2), ("d", None, 2, 5), ("d", "MID", 5, None)}
    for order in (range(5), [1, 4, 4]):  # the second time, snapshots are loaded again
        for n in order:
            load(n)
        versions = history.versions().collect()
        assert {(r.client_id, r.segment, r.valid_from.month, r.valid_to and r.valid_to.month) for r in versions} == expected and len(versions) == 8
    paid = [("a", dt.date(2023, 12, 31), 1), ("a", dt.date(2024, 2, 29), 10), ("a", dt.date(2024, 3, 1), 100), ("a", dt.date(2024, 3, 1), None),
            ("b", dt.date(2025, 1, 1), 1000), ("x", dt.date(2024, 3, 1), 1), (None, None, 1)]
    payments = spark.createDataFrame(paid, "client_id string, transaction_date date, total_revenue_huf int")
    rows = payments_per_version(history.versions(), payments, payments).where("payments > 0").collect()
    assert {(r.client_id, r.valid_from.month, r.payments, int(r.total_revenue_huf)) for r in rows} == {("a", 1, 1, 10), ("a", 3, 2, 100), ("b", 2, 1, 1000)}
