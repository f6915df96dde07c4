"""Operators against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paylens.functions.decimals import exact_ratio
from paylens.functions.text import title_case
from paylens.operators.ranking import rank_within
from paylens.operators.sequences import sessionize, with_predecessor


def _brute_rank(rows, descending, nulls_first):
    out = {}
    for g in {r[1] for r in rows}:
        vals = [r[2] for r in rows if r[1] == g]
        for key, _, v in [r for r in rows if r[1] == g]:
            if v is None:
                rank = 1 if nulls_first else 1 + sum(x is not None for x in vals)
            else:
                better = sum(x is not None and (x > v if descending else x < v) for x in vals)
                rank = 1 + better + (sum(x is None for x in vals) if nulls_first else 0)
            out[key] = rank
    return out


@pytest.mark.parametrize("descending,nulls_first", [(True, True), (True, False), (False, True), (False, False)])
def test_rank_within_equals_brute_force(spark, descending, nulls_first):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.choice([None, Decimal(rnd.randint(0, 40))]))
            for i in range(600)]
    df = spark.createDataFrame(rows, "k int, g string, v decimal(10,0)")
    want = _brute_rank(rows, descending, nulls_first)
    for ranked in (rank_within(df, ["g"], "v", "r", descending=descending, nulls_first=nulls_first, slices=5),
                   rank_within(df, ["g"], "v", "r", descending=descending, nulls_first=nulls_first)):
        got = {row.k: row.r for row in ranked.collect()}
        assert got == want


def test_predecessor_within_horizon_matches_brute_force(spark):
    rnd = random.Random(9)
    base = dt.datetime(2024, 1, 1)
    rows = [(f"T{i:04d}", rnd.choice(["c1", "c2"]), base + dt.timedelta(seconds=rnd.randint(0, 20_000)))
            for i in range(400)]
    rows.append(("T9998", "c1", rows[0][2]))  # an exact tie in time
    rows.append(("T9997", "c2", base + dt.timedelta(seconds=30_000)))
    rows.append(("T9996", "c2", base + dt.timedelta(seconds=30_600, microseconds=500_000)))  # just over the horizon
    rows.append(("T9995", "c2", base + dt.timedelta(seconds=31_200, microseconds=500_000)))  # exactly on it
    df = spark.createDataFrame(rows, "id string, c string, ts timestamp_ntz")
    got = {r.id: r._prev_id for r in with_predecessor(df, ["c"], "ts", "id", 600, []).collect()}
    want = {}
    for c in ("c1", "c2"):
        seq = sorted((r for r in rows if r[1] == c), key=lambda r: (r[2], r[0]))
        for prev, cur in zip([None] + seq, seq):
            ok = prev is not None and (cur[2] - prev[2]).total_seconds() <= 600
            want[cur[0]] = prev[0] if ok else None
    assert got == want


def test_predecessors_of_odd_rows_take_one_shuffle(spark):
    day = dt.datetime(1969, 12, 31)
    rows = [("a", None, day), ("b", None, day + dt.timedelta(seconds=600)), ("b", None, day + dt.timedelta(seconds=600)),
            ("c", "x", None), ("d", "x", None), (None, "x", day), ("e", "x", day + dt.timedelta(seconds=1))]
    rows += [(f"h{n:02d}", "h", dt.datetime(1970, 1, 1) + dt.timedelta(minutes=10 * n)) for n in range(-40, 40)]
    linked = with_predecessor(spark.createDataFrame(rows, "id string, c string, ts timestamp_ntz"), ["c"], "ts", "id", 600, [])
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    got = linked.where("c IS NULL OR c = 'x'").select("id", "_prev_id", "_prev_ts").collect()
    late = day + dt.timedelta(seconds=600)
    assert sorted(map(tuple, got), key=str) == sorted(
        [("a", None, None), ("b", "a", day), ("b", "b", late), ("c", None, None), ("d", None, None), (None, None, None), ("e", None, day)], key=str)
    ids = [row[0] for row in rows if row[1] == "h"]
    assert {r.id: r._prev_id for r in linked.where("c = 'h'").collect()} == dict(zip(ids, [None, *ids]))


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 5, 1, 23, 0)
    rows = [(f"T{i:04d}", rnd.choice(["a", "b"]), base + dt.timedelta(minutes=rnd.randint(0, 600)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id string, c string, ts timestamp_ntz")
    got = {r.id: r.session_start for r in sessionize(df, ["c"], "ts", "id", 1800).collect()}
    want = {}
    for c in ("a", "b"):
        start, last = None, None
        for r in sorted((r for r in rows if r[1] == c), key=lambda r: (r[2], r[0])):
            if last is None or (r[2] - last).total_seconds() > 1800:
                start = r[2]
            want[r[0]] = start
            last = r[2]
    assert got == want


def test_exact_ratio_rounds_once_half_away_from_zero(spark):
    # Pairs whose 6-place quotient lands on a tie that the exact value does not reach.
    cases = [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")),
             (Decimal("2000000.01"), Decimal("16000000.00")), (Decimal("-0.05"), Decimal("2.00")),
             (Decimal("1.00"), Decimal("0.00")), (None, Decimal("3.00")), (Decimal("10.00"), Decimal("3.00")),
             (Decimal("5.00"), Decimal("3999999.99"))]
    df = spark.createDataFrame(cases, "n decimal(20,2), d decimal(20,2)")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), 2, 20)).collect()]
    for (n, d), g in zip(cases, got):
        if n is None or d == 0:
            assert g is None
        else:
            q = n / d
            sign = -1 if q < 0 else 1
            want = sign * (abs(n) * 100 * 2 + abs(d)) // (2 * abs(d)) / Decimal(100)
            assert g == want, (n, d, g, want)


def test_title_case_runs(spark):
    # Made-up company names for the test.
    names = ["smith-jones LLC", "o'neil, 3M co", "ÁRVÍZ_tűrő kft.", None, "", "  double  space "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(title_case(F.col("n"))).collect()]
    assert got == ["Smith-Jones Llc", "O'Neil, 3m Co", "Árvíz_Tűrő Kft.", None, "", "  Double  Space "]


def test_lower_median_equals_brute_force(spark):
    from paylens.operators.ranking import lower_median

    rnd = random.Random(11)
    rows = [(rnd.choice(["x", "y", None]), rnd.choice([None] + [Decimal(rnd.randint(1, 60)) for _ in range(5)]))
            for _ in range(700)]
    df = spark.createDataFrame(rows, "g string, v decimal(10,0)")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v", slices=6).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(r[1] for r in rows if r[0] == g and r[1] is not None)
        want[g] = vals[-(-len(vals) // 2) - 1]
    assert got == want



def test_hour_floor_ignores_the_session_time_zone(spark):
    from paylens.functions.dates import hour_floor

    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 45, 10),), (dt.datetime(1969, 12, 31, 23, 30),),
                                (None,)], "ts timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "Europe/Budapest"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(hour_floor(F.col("ts"))).collect()]
            assert got == [dt.datetime(2024, 3, 31, 2), dt.datetime(1969, 12, 31, 23), None], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_second_gaps_ignore_the_session_time_zone(spark):
    from paylens.functions.dates import seconds_between

    # Spans across the spring-forward gap and the autumn fall-back in Budapest.
    pairs = [(dt.datetime(2024, 3, 31, 1, 59, 59, 500000), dt.datetime(2024, 3, 31, 3, 0, 0)),
             (dt.datetime(2024, 10, 27, 2, 30), dt.datetime(2024, 10, 27, 2, 40, 0, 999999)),
             (dt.datetime(2024, 1, 1, 0, 0, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 500000))]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Budapest"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(seconds_between(F.col("a"), F.col("b"))).collect()]
            assert got == [3600, 600, 0], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_exact_ratio_settles_ties_of_large_quotients(spark):
    # 0.015 / 0.00000002 style: huge growth percentages whose 6-place quotient is a tie.
    cases = [(Decimal("123456789012.345"), Decimal("1.00")), (Decimal("-2469135780.25"), Decimal("0.02")),
             (Decimal("1000000000000.01"), Decimal("8.00"))]
    df = spark.createDataFrame(cases, "n decimal(30,3), d decimal(20,2)")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), 2, 38)).collect()]
    for (n, d), g in zip(cases, got):
        a, b = abs(n) * 100, abs(d)
        whole = (2 * a + b) // (2 * b)
        want = (-1 if (n < 0) != (d < 0) else 1) * whole / Decimal(100)
        assert g == want, (n, d, g, want)
