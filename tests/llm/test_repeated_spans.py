"""Removal of repeated byte strings against a search through all of them."""

from hashlib import sha256

import pytest

import corpus_pipeline
from paylens.llm.corpus import WorkTables, texts_by_id
from paylens.llm.repeated_spans import LONGEST, PARTS, marked_runs, remove_repeats, text_runs
from tests.llm.corpora import ODD_TEXTS, documents, prose

SHARED = prose(1, 60)


def expected(texts, size=50):
    seen, rows = set(), []
    for text in texts:
        data = (text or "").encode()
        strings = [data[n:n + size] for n in range(len(data) - size + 1)]
        gone = bytearray(len(data))
        for n, string in enumerate(strings):
            if string in seen:
                gone[n:n + size] = b"\1" * size
        seen.update(strings)
        rest = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False))
        rows.append((len(data), sum(gone), runs, sha256(rest).hexdigest()))
    return rows


def check(spark, texts):
    rows = remove_repeats(documents(spark, texts).repartition(3)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == expected(texts)
    return rows


def test_shared_passages(spark):
    texts = [prose(n, 80) for n in range(2, 12)]
    cut = [SHARED[n:n + 120] for n in range(0, 40, 3)]
    texts += [prose(20 + n, 15) + " " + c + " " + prose(50 + n, 15) for n, c in enumerate(cut)]
    texts += [SHARED, SHARED, SHARED[:49], SHARED[:50], SHARED[10:61] + SHARED[5:70], texts[3], texts[3][7:] + "x"]
    check(spark, texts)


def test_odd_texts(spark):
    texts = ODD_TEXTS + ["ab" * 100, "ba" * 60, "é" * 40 + "x", "yé" + "é" * 39, "a" * 60, "b" * 49]
    rows = check(spark, texts)
    for row in rows:
        assert len(row.kept.encode()) >= row.n_bytes - row.n_removed


def test_text_longer_than_what_is_ranked_at_once(spark):
    long = prose(5, 200_000) + prose(6, 200_000)
    assert len(long) > LONGEST
    check(spark, [long[1000:1400], long, "x" + long[LONGEST - 300:LONGEST + 300], prose(7, 100)])


def test_a_letter_cut_in_half_stays(spark):
    rows = remove_repeats(documents(spark, ["é" + "a" * 49, "ĩ" + "a" * 49])).orderBy("doc_id").collect()
    assert rows[1].n_removed == 50 and rows[1].kept == "ĩ"


@pytest.mark.parametrize("texts", [[], [None], ["short"]])
def test_nothing_to_remove(spark, texts):
    check(spark, texts)


def test_rows_that_come_twice(spark):
    texts = [SHARED, "x " + SHARED[:200], None, prose(3, 30)]
    docs = documents(spark, texts)
    rows = remove_repeats(docs.union(docs)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [row for row in expected(texts) for _ in range(2)]


def test_runs_are_shuffled_once_to_find_common_marks(spark, capsys):
    runs = marked_runs(text_runs(texts_by_id(documents(spark, [SHARED, prose(2, 60), "x " + SHARED])), 50, 0), 4)
    assert {row.doc_id for row in runs.collect()} == {0, 2}
    runs.explain()
    assert "ReusedExchange" in capsys.readouterr().out.split("Initial Plan")[0]


def test_a_line_that_a_text_repeats_is_compared_once(spark):
    texts = texts_by_id(documents(spark, [(SHARED[:100] + "\n") * 500]))
    assert sum(text_runs(texts, 50, part).count() for part in range(PARTS)) < 100


@pytest.fixture
def tables(monkeypatch):
    """Rows of each work table that is written."""
    rows, write = {}, WorkTables.write

    def counted(self, df, name):
        table = write(self, df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(WorkTables, "write", counted)
    return rows


def test_short_common_phrases_leave_no_strings_to_rank(spark, tables):
    check(spark, [prose(n, 20) + " " + SHARED[:30] + " " + prose(n + 50, 20) for n in range(2, 8)])
    assert tables["strings"] == 0


def test_the_pipeline_never_stores_all_runs_at_once(spark, tables):
    texts = [prose(n % 4, 300) for n in range(8)]
    kept = corpus_pipeline.repeated_text(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [row.text for row in kept] == texts[:4] + [""] * 4
    runs = [rows for name, rows in tables.items() if name.startswith("runs")]
    assert 0 < max(runs) < 0.6 * sum(runs)


def test_the_pipeline_joins_texts_once(spark, capsys):
    docs = documents(spark, [SHARED, None, "x " + SHARED]).selectExpr("'web' AS source", "text", "doc_id", "-1 AS n_chars")
    kept = corpus_pipeline.repeated_text(spark, docs, "")
    kept.explain()
    assert "Join" not in capsys.readouterr().out.split("MapInArrow")[0]  # nothing is joined after texts are cut
    rows = kept.orderBy("doc_id").collect()
    assert kept.columns == docs.columns and [(r.source, r.text, r.n_chars) for r in rows] == [("web", SHARED, len(SHARED)), ("web", "", 0), ("web", "x ", 2)]
