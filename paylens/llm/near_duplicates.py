"""Near-duplicate documents by ProbMinHash sketches, banding and exact verification.

A document is the bag of its five-word shingles, weighted by how often each
occurs. Every shingle sends arrivals at a rate equal to its weight to random
registers; a register keeps the shingle that arrives first, so two sketches
agree in a register with the probability Jaccard similarity of their
documents. A document that repeats shingles gets a second sketch in which each
counts once, as in the comparison that decides. Documents that agree in a band of registers are compared exactly:
first with two of their bucket, then, where a bucket still holds several
classes, with all that share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.corpus import slices, texts_by_id, utf8, written
from paylens.llm.hashing import mix, windows, words_of

SHINGLE = 5
BANDS, ROWS = 20, 4  # at a similarity of 0.8, all bands miss with a chance of 3 in 100,000


def shingles(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs and the number of their text; a shorter text is one run of all its words."""
    words = words_of(data, ends)
    hashed, first = windows(words, SHINGLE)
    texts = words.text[first]
    number = np.bincount(words.text, minlength=len(ends) - 1)
    for size in range(1, SHINGLE):
        short, begin = windows(words, size)
        whole = number[words.text[begin]] == size
        hashed, texts = np.concatenate([hashed, short[whole]]), np.concatenate([texts, words.text[begin[whole]]])
    return hashed, texts


def sketch(hashed: np.ndarray, weight: np.ndarray, texts: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash of each text: the first shingle to arrive in each register (0 in texts without any).

    Arrivals of a shingle form a Poisson process. It ends early, once its next
    arrival comes later than all that its text's registers hold.
    """
    when = np.full(n_texts * registers, np.inf)
    who = np.zeros(n_texts * registers, np.uint64)
    clock, stream = np.zeros(len(hashed)), hashed.copy()
    while len(hashed):
        stream = mix(stream, np.uint64(1))
        uniform = ((stream >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53
        clock = clock - np.log(uniform) / weight
        place = texts * registers + (mix(stream, np.uint64(2)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(when, place, clock)
        first = when[place] == clock
        who[place[first]] = hashed[first]
        going = clock < when.reshape(n_texts, registers).max(axis=1)[texts]
        hashed, weight, texts, clock, stream = hashed[going], weight[going], texts[going], clock[going], stream[going]
    return who.reshape(n_texts, registers)


def bands_of(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    bands = mix(registers[:, ::ROWS], np.arange(BANDS, dtype=np.uint64))
    for row in range(1, ROWS):
        bands = mix(bands, registers[:, row::ROWS])
    return bands


def word_digest(text: bytes) -> bytes | None:
    """Digest of the words of a text, whatever white space is between them; None if it has none."""
    words = text.split()
    return blake2b(b" ".join(words), digest_size=16).digest() if words else None


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``same`` (equal for texts of equal words, null without words) and ``bands`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_000_000):
            data, ends = utf8(batch["text"])
            n = batch.num_rows
            hashed, texts = shingles(data, ends)
            _, at, weight = np.unique(mix(hashed, texts.astype(np.uint64)), return_index=True, return_counts=True)
            hashed, texts = hashed[at], texts[at]
            sets = bands_of(sketch(hashed, np.ones(len(hashed)), texts, n, BANDS * ROWS))
            repeats = np.bincount(texts[weight > 1], minlength=n) > 0  # in all others both sketches are the same
            own, number = repeats[texts], np.cumsum(repeats) - 1
            bags = bands_of(sketch(hashed[own], weight[own].astype(float), number[texts[own]], int(repeats.sum()), BANDS * ROWS))
            order = np.argsort(np.concatenate([np.arange(n), np.flatnonzero(repeats)]), kind="stable")
            bands = np.concatenate([sets, bags])[order]
            edges = np.concatenate([[0], np.cumsum(1 + repeats)]) * BANDS
            same = [word_digest(data[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(bands.view(np.int64).ravel()))
            yield pa.record_batch([batch["doc_id"], pa.array(same, pa.binary()), lists], ["doc_id", "same", "bands"])

    return texts_by_id(docs).mapInArrow(run, "doc_id long, same binary, bands array<long>")


def similar_pairs(candidates: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The candidate pairs (``a``, ``b``) whose sets of shingles have at least this Jaccard similarity."""
    wanted = candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = written(texts_by_id(docs).join(wanted.hint("shuffle_hash"), "doc_id"), "near-duplicates")
    pairs = (candidates.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
             .join(texts.select(F.col("doc_id").alias("a"), "text"), "a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500_000):
            sets = []
            for column in ("text", "b_text"):
                hashed, row = shingles(*utf8(batch[column]))
                keys, at = np.unique(mix(hashed, row.astype(np.uint64)), return_index=True)
                sets.append((keys, row[at]))
            (left, row), (right, other) = sets
            n = batch.num_rows
            common = np.bincount(row[np.isin(left, right, assume_unique=True)], minlength=n)
            either = np.bincount(row, minlength=n) + np.bincount(other, minlength=n) - common
            yield batch.select(["a", "b"]).filter(pa.array(common >= threshold * either - 1e-9))

    return pairs.select("a", "b", "text", "b_text").mapInArrow(compare, "a long, b long")


def classes(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id reachable over the links, for every linked document."""
    links = written(links.select("a", "b").union(links.select("b", "a")), "near-duplicates")
    found = links.groupBy(F.col("a").alias("doc_id")).agg(F.least("doc_id", F.min("b")).alias("class_id"))
    found = written(found, "near-duplicates")
    while True:
        # Each document takes the smallest class around it, then the class of that class.
        around = (links.join(found.select(F.col("doc_id").alias("b"), "class_id"), "b")
                  .groupBy(F.col("a").alias("doc_id")).agg(F.min("class_id").alias("near")))
        taken = found.join(around, "doc_id").select("doc_id", F.col("class_id").alias("before"), F.least("class_id", "near").alias("class_id"))
        of_class = found.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("above"))
        taken = written(taken.join(of_class, "class_id").select(
            "doc_id", "before", F.least("class_id", "above").alias("class_id")), "near-duplicates")
        found = taken.select("doc_id", "class_id")
        if taken.where(F.col("before") != F.col("class_id")).isEmpty():
            return found


def with_first_and_last(keyed: DataFrame, key: str) -> DataFrame:
    """Pairs (``a`` above ``b``) of every document with the first and the last one that has the same key."""
    ends = keyed.groupBy(key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where(F.col("low") < F.col("high"))
    return (keyed.join(written(ends, "near-duplicates"), key).select(F.col("doc_id").alias("a"), F.explode(F.array("low", "high")).alias("b"))
            .where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def with_class(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Adds ``class_id``; a document without links is a class of its own."""
    return rows.join(found, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))


def unsettled(banded: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` of the documents in buckets where some pair of different classes was not compared."""
    banded = written(with_class(banded, found), "near-duplicates")
    # Up to three documents, the first and the last make all pairs.
    buckets = (banded.groupBy("band").agg(F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
               .where((F.col("n") > 3) & (F.col("low") < F.col("high"))).select("band"))
    return banded.join(written(buckets, "near-duplicates"), "band").select("doc_id").distinct()


def rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """The shingles by which each document finds all that are similar: ``doc_id``, ``shingle``, ``size`` and ``rest``.

    All shingles are ordered from rare to common; ``size`` counts those of the
    document and ``rest`` those from this one on. Similar documents share at
    least ``threshold`` of either's shingles, so the first that they share has
    at least as many behind it. Shingles of one document only are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_000_000):
            hashed, row = shingles(*utf8(batch["text"]))
            _, at = np.unique(mix(hashed, row.astype(np.uint64)), return_index=True)
            hashed, row = hashed[at], row[at]
            size = np.bincount(row, minlength=batch.num_rows)[row]
            yield pa.record_batch([batch["doc_id"].take(pa.array(row)), pa.array(hashed.view(np.int64)), pa.array(size, pa.int64())],
                                  ["doc_id", "shingle", "size"])

    every = written(texts.select("doc_id", "text").mapInArrow(run, "doc_id long, shingle long, size long"), "near-duplicates")
    shared = written(every.groupBy("shingle").agg(F.count("*").alias("documents")).where(F.col("documents") > 1), "near-duplicates")
    from_common = Window.partitionBy("doc_id").orderBy(F.desc("documents"), F.desc("shingle"))
    return (every.join(shared, "shingle").withColumn("rest", F.row_number().over(from_common))
            .where(F.col("rest") >= threshold * F.col("size") - 1e-6).select("doc_id", "shingle", "size", "rest"))


def across_classes(rare: DataFrame, threshold: float) -> DataFrame:
    """All pairs (``a`` above ``b``) of different classes that can be similar, from rare shingles with ``class_id``.

    Of the class most common at a shingle, documents meet only those of other
    classes, so a large class costs no pairs of its own.
    """
    main = (rare.groupBy("shingle", "class_id").agg(F.count("*").alias("n")).groupBy("shingle")
            .agg(F.max(F.struct("n", "class_id"))["class_id"].alias("main"), F.count("*").alias("classes"))
            .where(F.col("classes") > 1).select("shingle", "main"))
    rare = written(rare.join(written(main, "near-duplicates"), "shingle").withColumn("is_main", F.col("class_id") == F.col("main")), "near-duplicates")
    share = threshold / (1 + threshold)  # of both sizes, that similar documents have in common
    # The smaller document of a pair needs more shingles behind the first shared one.
    small = rare.where(F.col("rest") >= 2 * share * F.col("size") - 1e-6).select(
        "shingle", F.col("is_main").alias("others_only"), F.col("doc_id").alias("a"), F.col("class_id").alias("a_class"),
        F.col("size").alias("a_size"), F.col("rest").alias("a_rest"))
    large = rare.select("shingle", F.explode(F.when(F.col("is_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("others_only"),
                        F.col("doc_id").alias("b"), "class_id", "size", "rest")
    fits = ((F.col("a_class") != F.col("class_id")) & (F.col("a_size") <= F.col("size"))
            & (F.least("a_rest", "rest") >= share * (F.col("a_size") + F.col("size")) - 1e-6))
    return (small.join(large, ["shingle", "others_only"]).where(fits)
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def linked_classes(banded: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """``doc_id`` and ``class_id`` of the linked documents among those that share a ``band``."""
    links = written(similar_pairs(written(with_first_and_last(banded, "band"), "near-duplicates"), docs, threshold), "near-duplicates")
    found = classes(links)
    open_ = written(unsettled(banded, found), "near-duplicates")
    if open_.isEmpty():
        return found
    texts = written(texts_by_id(docs).join(open_.hint("shuffle_hash"), "doc_id"), "near-duplicates")
    rare = written(rare_shingles(texts, threshold), "near-duplicates")
    for pairs in (lambda keyed: with_first_and_last(keyed, "shingle"), lambda keyed: across_classes(keyed, threshold)):
        # Pairs within a class would add nothing.
        new = pairs(written(with_class(rare, found), "near-duplicates"))
        of_a, of_b = (with_class(open_, found).select(F.col("doc_id").alias(n), F.col("class_id").alias(n + "_class")) for n in "ab")
        new = new.join(of_a, "a").join(of_b, "b").where(F.col("a_class") != F.col("b_class")).select("a", "b")
        more = written(similar_pairs(written(new, "near-duplicates"), texts, threshold), "near-duplicates")
        if not more.isEmpty():
            links = links.union(more)
            found = classes(links)
    return found


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near-duplicates of every document: ``doc_id``, ``class_id`` and ``representative``.

    Two documents are linked if the Jaccard similarity of their five-word
    shingles, each counted once, is at least ``threshold``; a class is what links connect, named by
    its smallest ``doc_id``, whose document represents it. Equal texts are
    sketched alike and compared once. In every band, documents are compared with
    the first and the last document of their bucket, which joins large classes
    without all their pairs. Documents of buckets that still hold several
    classes are then compared with every similar one of another class. A text
    that is missing or has no word is a class of its own. Other columns are left
    out.
    """
    all_ = written(sketched(docs), "near-duplicates")
    copies = all_.where(F.col("same").isNotNull()).groupBy("same").agg(F.min("doc_id").alias("first_id"))
    copies = written(copies, "near-duplicates")
    banded = (all_.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id")
              .select("doc_id", F.explode(F.array_distinct("bands")).alias("band")))
    found = linked_classes(banded, docs, threshold)
    named = copies.join(found.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "same", F.coalesce("class_id", "first_id").alias("class_id"))
    return (all_.select("doc_id", "same").join(named, "same", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("representative", F.col("doc_id") == F.col("class_id")))
