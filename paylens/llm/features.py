"""Hashed word and character n-grams of texts, and bounded training samples of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.corpus import slices, utf8
from paylens.llm.hashing import LETTER, WHITE, mix, windows, words_of

SLICE = 500_000


def grams(data: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...], within_words: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of as many bytes as one of ``sizes`` within a text, and the number of its text.

    ``within_words`` leaves out runs with white space anywhere but at an end.
    """
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    white = np.concatenate([[0], np.cumsum(WHITE[data])])
    hashes, texts = [], []
    for size in sizes:
        count = len(data) - size + 1
        if count <= 0:
            continue
        hashed = LETTER[data[:count]]
        for n in range(1, size):
            hashed = mix(hashed, LETTER[data[n:n + count]])
        kept = text[:count] == text[size - 1:]
        if within_words:
            kept &= white[size - 1:size - 1 + count] == white[1:count + 1]
        hashes.append(hashed[kept])
        texts.append(text[:count][kept])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(texts)


def word_grams(data: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of as many words as one of ``sizes``, and the number of its text."""
    words = words_of(data, ends)
    found = [(hashed, words.text[first]) for hashed, first in (windows(words, size) for size in sizes)]
    return np.concatenate([h for h, _ in found]), np.concatenate([t for _, t in found])


def hash_fraction(column: str) -> Column:
    """A number from 0 to 1 that depends on the value only, for samples that any partitioning repeats."""
    return F.pmod(F.xxhash64(F.lit("sample"), column), F.lit(1_000_000)) / 1_000_000


def class_sample(rows: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict]:
    """About ``per_class`` rows of each label, chosen by a hash of ``doc_id``, and the rows of each label in all."""
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_class / count)).otherwise(share)
    return rows.where(hash_fraction("doc_id") < share).limit(2 * per_class * max(1, len(counts))), counts


def sparse_features(docs: DataFrame, label: str, hashed, buckets: int) -> list[tuple]:
    """(label, bucket numbers, counts, calibration) of each document of a bounded sample.

    ``hashed`` gives the hashes of a batch and their texts. A row has ``buckets``
    entries at most, however long its text. A fifth is marked for calibration.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            hashes, texts = hashed(*utf8(batch["text"]))
            key, number = np.unique(texts * buckets + (hashes % np.uint64(buckets)).astype(np.int64), return_counts=True)
            at = np.searchsorted(key // buckets, np.arange(batch.num_rows + 1))
            parts = [(key[a:b] % buckets, number[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.record_batch(
                [batch["label"], pa.array([k.astype("<i4").tobytes() for k, _ in parts], pa.binary()),
                 pa.array([n.astype("<i4").tobytes() for _, n in parts], pa.binary()), batch["held"]],
                ["label", "bucket", "number", "held"])

    rows = (docs.select(F.col(label).cast("string").alias("label"), "text", (hash_fraction("doc_id") * 1000 % 5 < 1).alias("held"), "doc_id")
            .mapInArrow(count, "label string, bucket binary, number binary, held boolean").collect())
    return [(r.label, np.frombuffer(r.bucket, "<i4"), np.frombuffer(r.number, "<i4").astype(np.float32), r.held) for r in rows]
