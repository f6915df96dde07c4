"""Reading of corpus tables, work folders, and batches of texts inside tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import run_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table of a folder of corpus tables."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Only the id and the text of each document; a missing text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


class WorkTables:
    """Intermediate tables of one run, written as Parquet in a fresh folder below the shared one.

    Reading a table back cuts the lineage: later steps read its files, also
    after executors are lost. A table can be dropped once nothing reads it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder, self.written = spark, run_folder(spark, purpose), set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        with shuffles_freed(self.spark):
            df.write.parquet(f"{self.folder}/{name}")
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            self.written.remove(name)  # fails for a table that this run did not write
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, an action frees its shuffle files as soon as it ends, not when the driver collects garbage."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once in the shared folder and read back."""
    return WorkTables(df.sparkSession, purpose).write(df, "rows")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, from ``folder`` or else the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and the offset at which each begins (one more at the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Runs of rows that hold about ``max_bytes`` of text at most, or one row where that alone is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last
