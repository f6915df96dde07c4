"""Token ids of a corpus in ORC files.

Integer run-length encoding keeps the ids small, readers take stripes in
parallel, and row indexes with Bloom filters on the document id let a lookup
skip most of a file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.corpus import slices, texts_by_id
from paylens.llm.library_ids import library_ids

ROWS = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer: bytes, folder: str, end_id: int, fold: bool = False) -> None:
    """Encodes whole texts, ends each with ``end_id`` and writes them to ORC files in ascending order of ``doc_id``.

    File after file, row after row, the ids of ``doc_id`` ascend. A missing text
    counts as empty and has the end id only. Other columns are left out;
    repeated rows are written as often as they come. An empty table gives files
    without rows. ``fold`` is for tokenizers that lower case.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = library_ids(shared.value, fold), 0
        part = TaskContext.get().partitionId()
        for batch in slices(batches, 8_000_000):
            ids, starts = known.ended(batch["text"], end_id)
            sizes, ends = np.diff(starts), starts[1:]
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view("<i4")))
            yield pa.record_batch(
                [pa.array([part] * len(sizes), pa.int32()), batch["doc_id"], pa.array(start + ends - sizes), pa.array(sizes), lists],
                ["part", "doc_id", "start_in_part", "n_tokens", "ids"])
            start += int(ends[-1])

    (texts_by_id(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, ROWS)
     .write.option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.row.index.stride", "1000").orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    rows = spark.read.schema(ROWS).orc(folder)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One row per written part: a running total over them fits one task at any size.
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def find_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The documents with these ids, as ``read_token_files`` gives them.

    The filter reaches the files, whose indexes let the reader skip all groups of 1,000 rows that hold none of them.
    """
    return read_token_files(spark, folder).where(F.col("doc_id").isin(doc_ids))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<i4"), lists.offsets.to_pylist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                  ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
