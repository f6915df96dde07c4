"""Queries whose result no SQL states exactly: brute force, round trips and held-out accuracy."""

import io
import math
import zipfile
from collections import Counter
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from paylens import jobs
from paylens.functions.text import name_key_text
from paylens.sources import workbooks
from paylens.sources.tables import Sources
from tests.compare import duck


def test_duplicate_registrations_match_brute_force(spark, odd):
    clients = Sources(spark, odd).client_accounts.toPandas()
    clients = clients[clients.company_name.notna()]
    keys = clients.assign(k=clients.company_name.map(name_key_text))
    groups = keys.groupby("k").client_id.agg(["count", "min"])
    expected = {(r.client_id, r.k, int(groups.loc[r.k, "count"]), groups.loc[r.k, "min"])
                for r in keys.itertuples() if groups.loc[r.k, "count"] > 1}
    got = {(r.client_id, r.name_key, r.group_size, r.first_client_id)
           for r in jobs.duplicate_registration_candidates(spark, odd).collect()}
    assert got == expected and got


def test_name_key_folds_case_space_and_form():
    # NFC: 'e' + combining acute equals the precomposed letter; folding maps 'ß' to 'ss'.
    assert name_key_text("  Straße   Kft ") == name_key_text("STRASSE kft")
    assert name_key_text("Café Zrt") == name_key_text("café zrt")
    assert name_key_text(None) is None


def test_approx_distinct_clients_within_five_percent(spark, odd):
    exact = {(r[0], r[1]): r[2] for r in duck(odd).sql(
        "SELECT CAST(date_trunc('month', transaction_date) AS DATE), send_currency || '→' || receive_currency,"
        " count(DISTINCT client_id) FROM payments WHERE status = 'completed' GROUP BY ALL").fetchall()}
    got = {(r.month_start, r.corridor): r.approx_clients
           for r in jobs.approx_monthly_distinct_clients(spark, odd).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert (got[key] == 0) if n == 0 else abs(got[key] - n) <= 0.05 * n, (key, n, got[key])


def test_approx_quantiles_are_actual_amounts_with_small_rank_error(spark, odd):
    pay = Sources(spark, odd).payments.where("status = 'completed' AND send_amount IS NOT NULL").toPandas()
    for r in jobs.approx_amount_quantiles(spark, odd).collect():
        group = pay[pay.send_currency.isna()] if r.send_currency is None else pay[pay.send_currency == r.send_currency]
        values = sorted(group.send_amount)
        n = len(values)
        assert r.payments == n
        for p, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in values
            exact_rank = math.ceil(p * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert min(abs(exact_rank - lo), abs(exact_rank - hi)) <= 0.01 * n or lo <= exact_rank <= hi


def test_stratified_sample_is_stable_and_proportional(spark, odd):
    sample = jobs.stratified_payment_sample(spark, odd)
    again = jobs.stratified_payment_sample(spark, odd.rstrip("/")).repartition(3)
    ids = sorted(r[0] for r in sample.select("transaction_id").collect())
    assert ids == sorted(r[0] for r in again.select("transaction_id").collect())
    assert len(ids) == len(set(ids))
    done = Sources(spark, odd).payments.where("status = 'completed'")
    corridor = F.concat("send_currency", F.lit("→"), "receive_currency").alias("c")
    sizes = Counter({r.c: r["count"] for r in done.groupBy(corridor).count().collect()})
    got = Counter({r.c: r["count"] for r in sample.groupBy(corridor).count().collect()})
    assert sample.join(done, "transaction_id", "left_anti").count() == 0
    picked = done.join(sample.select("transaction_id"), "transaction_id", "left_semi")
    assert sorted(map(tuple, picked.collect()), key=str) == sorted(map(tuple, sample.select(*done.columns)
                                                                        .collect()), key=str)
    for c, n in sizes.items():
        assert abs(got.get(c, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, (c, n, got.get(c, 0))


def _xlsx(sheets: dict[str, str], shared: list[str] | None = None) -> bytes:
    """A minimal workbook made up for the test: sheet name -> sheetData XML."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rns}><sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        for i, data in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f"<worksheet {ns}><sheetData>{data}</sheetData></worksheet>")
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
    return buf.getvalue()


def test_workbook_scan_handles_shared_inline_blank_and_missing_sheets(spark):
    def inline(ref, text):
        return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'

    first = _xlsx({"Other": "", "Revenue_Targets":
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   f'<row r="2">{inline("A2", "2023-7")}<c r="B2"><v>1500.5</v></c></row>'
                   f'<row r="4">{inline("A4", "2023-08")}</row>'},
                  shared=["month", "revenue_target_huf"])
    second = _xlsx({"Revenue_Targets": f'<row r="1">{inline("B1", "revenue_target_huf")}{inline("A1", "month")}</row>'
                    f'<row r="2"><c r="B2"><v>7</v></c>{inline("A2", "2024-01")}</row>'})
    missing = _xlsx({"FX_Fee_Schedule": f'<row r="1">{inline("A1", "corridor")}</row>'})
    books = spark.createDataFrame([(1, "u/a.xlsx", first), (2, "v/b.xlsx", second), (3, "w/c.xlsx", missing)],
                                  "workbook_id bigint, file_path string, content binary")
    rows = sorted(tuple(r) for r in workbooks.workbook_sheet_scan(
        books, "Revenue_Targets", workbooks.TARGET_COLUMNS).collect())
    assert rows == [(1, "u/a.xlsx", 2, "2023-7", 1500.5), (1, "u/a.xlsx", 4, "2023-08", None),
                    (2, "v/b.xlsx", 2, "2024-01", 7.0)]


def test_workbook_ingest_round_trips_the_stored_files(spark, odd):
    books = Sources(spark, odd).plan_workbooks.toPandas()
    expected = set()
    for r in books.itertuples():
        sheet = workbooks.read_sheet(bytes(r.content), "Revenue_Targets")
        for number, cells in (sheet or [])[1:]:
            expected.add((r.workbook_id, r.file_path, number, cells.get("A"), cells.get("B")))
    got = {tuple(x) for x in jobs.workbook_target_ingest(spark, odd).collect()}
    assert got == expected and got


def test_plan_consolidation_matches_brute_force(spark, small):
    books = Sources(spark, small).plan_workbooks.toPandas()
    books["unit"] = books.file_path.map(lambda p: p.rsplit("/", 1)[0] if "/" in p else "")
    newest = books.sort_values(["modified_at", "workbook_id"]).groupby("unit").tail(1)
    totals: dict = {}
    for r in newest.itertuples():
        for _, cells in (workbooks.read_sheet(bytes(r.content), "Revenue_Targets") or [])[1:]:
            if cells.get("A") is None:
                continue
            y, m = str(cells["A"]).split("-")
            key = pd.Timestamp(int(y), int(m), 1).date()
            units, total = totals.get(key, (0, Decimal(0)))
            if cells.get("B") is not None:
                units, total = units + 1, total + Decimal(repr(cells["B"])).quantize(Decimal("0.01"))
            totals[key] = (units, total)
    got = {r.month_start: (r.units, r.plan_huf or Decimal(0))
           for r in jobs.target_plan_consolidation(spark, small).collect()}
    assert got == totals


def test_value_segments_cover_every_client_in_revenue_order(spark, odd):
    seg = jobs.client_value_segments(spark, odd).toPandas()
    known = Sources(spark, odd).payments.where("status = 'completed' AND client_id IS NOT NULL") \
        .select("client_id").distinct().count()
    assert len(seg) == seg.client_id.nunique() == known
    assert set(seg.value_segment) <= set(range(4))
    means = seg.assign(r=seg.revenue_huf.astype(float)).groupby("value_segment").r.mean()
    assert list(means.index) == sorted(means.index) and means.is_monotonic_increasing


def test_failure_model_beats_or_matches_the_majority_guess(spark, odd):
    scored = jobs.payment_failure_model(spark, odd).where("is_test").toPandas()
    accuracy = (scored.predicted_failed == scored.actual_failed).mean()
    majority = max(scored.actual_failed.mean(), 1 - scored.actual_failed.mean())
    assert len(scored) > 100 and accuracy >= majority - 0.01
    assert scored.failure_probability.between(0, 1).all()


def test_workbooks_from_a_folder(spark):
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="paylens-books-")
    os.makedirs(os.path.join(folder, "unit_a"))
    # Made-up workbook for the test.
    book = _xlsx({"FX_Fee_Schedule": '<row r="1"><c r="A1" t="inlineStr"><is><t>corridor</t></is></c>'
                  '<c r="B1" t="inlineStr"><is><t>target_markup_pct</t></is></c></row>'
                  '<row r="2"><c r="A2" t="inlineStr"><is><t>EUR→HUF</t></is></c><c r="B2"><v>0.0145</v></c></row>'})
    with open(os.path.join(folder, "unit_a", "plan.xlsx"), "wb") as f:
        f.write(book)
    with open(os.path.join(folder, "unit_a", "notes.txt"), "w") as f:
        f.write("not a workbook")
    books = workbooks.workbook_files(spark, folder + "/*/")
    rows = workbooks.workbook_sheet_scan(books, "FX_Fee_Schedule", workbooks.FEE_COLUMNS).collect()
    assert [(r.sheet_row, r.corridor, r.target_markup_pct, r.max_markup_pct) for r in rows] == [
        (2, "EUR→HUF", 0.0145, None)]
    assert rows[0].file_path.endswith("unit_a/plan.xlsx")
