"""Web archives written, read front to back as any WARC reader would, and read through their index."""

import glob
import gzip
from hashlib import sha1

import pytest

from paylens.llm.web_archives import parsed, payload_places, read_records, record, runs, write_archives

LONG, OTHER = "<p>é\r\n\r\n</p>" * 100, "x" * 1000  # made-up pages
HTML = [LONG, "short", None, LONG, "short", OTHER, "", LONG, "y" * 999, "y" * 999, "word " * 400_000]


@pytest.fixture
def pages(spark):
    rows = [(n, None if n == 3 else f"https://site.example/ü {n}\r\n", html, 1, "z") for n, html in enumerate(HTML)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, length int, file string").repartition(3)


def test_records_come_back_whole(spark, pages, tmp_path):
    index = write_archives(pages, str(tmp_path))
    rows = {r.record_id: r for r in read_records(index, str(tmp_path)).collect()}
    assert rows.keys() == {*range(len(HTML))}
    for n, html in enumerate(HTML):
        payload = (html or "").encode()
        holder = max(m for m, other in enumerate(HTML) if other == html) if len(payload) >= 1000 else n
        assert (rows[n].payload_bytes, rows[n].payload_digest) == (len(payload), sha1(payload).hexdigest())
        assert (rows[n].record_type, rows[n].refers_to) == (("response", None) if n == holder else ("revisit", holder))
        assert rows[n].html == ((html or "") if n == holder else None)
        assert rows[n].url == (None if n == 3 else f"https://site.example/%C3%BC%20{n}%0D%0A")


def test_html_of_selected_pages(spark, pages, tmp_path):
    index = write_archives(pages, str(tmp_path))
    places = payload_places(index, index.where("page_id in (0, 3, 4)"))
    assert {r.page_id: r.html for r in read_records(places, str(tmp_path)).collect()} == {0: LONG, 3: LONG, 4: "short"}


def test_archives_are_valid_from_front_to_back(spark, pages, tmp_path):
    write_archives(pages, str(tmp_path))
    types = []
    for path in glob.glob(f"{tmp_path}/archives/*.warc.gz"):
        with gzip.open(path) as file:
            while line := file.readline():
                assert line == b"WARC/1.1\r\n"
                fields = dict(iter(lambda file=file: tuple(file.readline().decode().rstrip("\r\n").split(": ", 1)), ("",)))
                file.read(int(fields["Content-Length"]))
                assert file.read(4) == b"\r\n\r\n"
                types.append(fields["WARC-Type"])
    assert sorted(types) == ["response"] * 9 + ["revisit"] * 2


def test_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    rows = [(5, None, OTHER), (5, None, OTHER), (None, None, OTHER), (1, None, OTHER)]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = [(r.record_id, r.record_type, r.refers_to) for r in read_records(index, str(tmp_path / "a"), html=False).collect()]
    assert sorted(found, key=str) == [(1, "revisit", 5), (5, "response", None), (5, "response", None), (None, "revisit", 5)]
    index = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "b"))
    assert read_records(index, str(tmp_path / "b")).collect() == []


def test_neighbours_are_read_together():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 300_000, 10), ("b", 0, 3_000_000), ("b", 3_000_000, 3_000_000)]
    assert [len(run) for run in runs(places)] == [2, 1, 1, 1]


def test_a_damaged_payload_is_noticed():
    with pytest.raises(ValueError, match="damaged"):
        parsed(record("a", "2024-01-01T00:00:00Z", 1, None, b"text", sha1(b"other").hexdigest(), None))
