"""Web pages in WARC archives, found again through an index of their records.

Every record is compressed on its own, and the index holds where it lies. A
reader picks records from the index, sorts them by place, and fetches
neighbours with one read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paylens.llm.corpus import slices, written

PLACE = [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64())]
INDEX = pa.schema([*PLACE, ("url", pa.string()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
RECORD = pa.schema([("page_id", pa.int64()), ("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("html", pa.string())])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GAP, MOST = 256 * 1024, 4 * 1024 * 1024  # bytes between records that one read skips over, and bytes of one read
READ_PER_TASK = 64 * 1024 * 1024
PRINTABLE = "".join(map(chr, range(33, 127)))


def storage(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store that a path names, and the path within it."""
    return pa.fs.FileSystem.from_uri("s3" + path[3:] if path.startswith("s3a:") else path)


def record(archive: str, date: str, page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: the page as a server's answer, without its payload if another record holds the same."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    named = f"<urn:page:{archive}:%s>"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": named % ("" if page_id is None else page_id),
              "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + digest, "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=PRINTABLE)
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": named % refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_of(name: str | None) -> int | None:
    """The page that a record's name ends with."""
    number = name[:-1].rpartition(":")[2] if name else ""
    return int(number) if number else None


def parsed(member: bytes) -> tuple:
    """The columns of a record from ``record_id`` on. Raises ValueError if the payload is not what the digest says."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, html = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and sha1(html).hexdigest() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(html)
    return (page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], page_of(fields.get("WARC-Refers-To")), size, digest,
            None if revisit else html.decode("utf-8", "replace"))


def write_archives(pages: DataFrame, folder: str, least_shared: int = 1000) -> DataFrame:
    """Writes a record for every page to archives in ``folder`` and returns their index, stored beside them.

    Of pages with equal html of at least ``least_shared`` bytes, the one with
    the largest ``page_id`` is a response and the others are revisits that refer
    to it; all smaller ones are responses. Missing html counts as empty, and a
    missing url is left out. Other columns are left out. Repeated rows get a
    record each, all of the same type. The index names only files of tasks that
    ended well, so those of lost executors are never read.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("payload_digest"))
    shared = (pages.where(F.octet_length("html") >= least_shared).groupBy("payload_digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    # Read from files, so that the join knows its size and can split the copies of one page.
    marked = pages.join(written(shared, "shared-payloads"), "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    archive, date = uuid.uuid4().hex, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, place = storage(f"{folder}/archives/{archive}-{task.partitionId():06}-{task.taskAttemptId()}.warc.gz")
        out, offset = None, 0
        for batch in slices(batches, 8_000_000, "html"):
            if out is None:
                store.create_dir(place.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(place, compression=None)
            offsets, lengths = [], []
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "payload_digest", "refers_to")), strict=True):
                data = record(archive, date, *row)
                out.write(data)
                offsets.append(offset)
                lengths.append(len(data))
                offset += len(data)
            types = ["revisit" if r else "response" for r in batch["refers_to"].is_valid().to_pylist()]
            yield pa.record_batch([pa.array([place.rpartition("/")[2]] * len(types)), pa.array(offsets), pa.array(lengths), batch["page_id"], batch["url"],
                                   batch["payload_digest"], pa.array(types), batch["refers_to"]], schema=INDEX)
        if out is not None:
            out.close()

    marked.mapInArrow(write, from_arrow_schema(INDEX)).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(from_arrow_schema(INDEX)).parquet(f"{folder}/index")


def payload_places(index: DataFrame, selected: DataFrame) -> DataFrame:
    """For selected rows of the index, the places of the records that hold their html."""
    held = index.where("record_type = 'response'").select(F.col("page_id").alias("holder"), "file", "offset", "length").dropDuplicates(["holder"])
    return selected.select("page_id", F.coalesce("refers_to", "page_id").alias("holder")).join(held, "holder").drop("holder")


def read_records(selected: DataFrame, folder: str, html: bool = True) -> DataFrame:
    """Reads records at the places that ``selected`` lists (``page_id``, ``file``, ``offset``, ``length``, as in the index).

    Returns the ``page_id`` asked for and, from the archive, ``record_id`` (the
    page that the record was written for), ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``html``, which is
    null for revisits and where ``html`` is off.
    """
    size = selected.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = storage(f"{folder}/archives")
        name, file = None, None
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length", "page_id")), strict=True))
            for run in runs(rows):
                if run[0][0] != name:
                    name, file = run[0][0], store.open_input_file(f"{place}/{run[0][0]}")
                begin = run[0][1]
                data = file.read_at(max(o + n for _, o, n, _ in run) - begin, begin)
                found = [(page_id, *parsed(data[o - begin:o - begin + n])) for _, o, n, page_id in run]
                columns = [list(c) for c in zip(*found, strict=True)]
                if not html:
                    columns[-1] = [None] * len(found)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, RECORD.types, strict=True)], schema=RECORD)

    places = selected.select("file", "offset", "length", "page_id")
    return (places.repartitionByRange(-(-size // READ_PER_TASK) or 1, "file", "offset", "page_id")
            .sortWithinPartitions("file", "offset").mapInArrow(read, from_arrow_schema(RECORD)))


def runs(rows: list[tuple]) -> Iterator[list[tuple]]:
    """Sorted places (file, offset, length, ...) joined to runs that one read fetches."""
    run: list[tuple] = []
    for row in rows:
        if run and (row[0] != run[0][0] or row[1] > run[-1][1] + run[-1][2] + GAP or row[1] + row[2] > run[0][1] + MOST):
            yield run
            run = []
        run.append(row)
    if run:
        yield run
