"""Removal of long byte strings that already stand in an earlier document, by prefix doubling.

A string is compared by rank, a 64-bit hash, not by its bytes; two different
strings share one with a chance of 1 in 2^64. Ranks start from 8 bytes and double
within a task: the rank of 2n bytes follows from the ranks of n bytes at a
position and n further on. Spark groups positions by the ranks of two lengths:
first those of short strings, where it drops what only one document has, and
then those of the full length.

Not every position is sorted. Each string of the full length holds one short
string of lowest rank; equal strings hold the same one at the same place. These
sampled positions stand for all strings around them, a run. Runs that are equal
as a whole are settled together. Runs that differ somewhere are cut into pieces,
and only the strings of pieces whose common bytes stand in several documents are
ranked one by one. Only ranks and ids are compared across documents; where a run
stands is found again in its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.llm.corpus import WorkTables, slices, texts_by_id, utf8
from paylens.llm.hashing import mix, sums

SHORT = 20  # bytes of the short strings that mark positions
PIECE = 8  # starts in a piece of a run
PARTS = 2  # runs are compared in so many parts, one after the other, to save disk
SLICE = 250_000
LONGEST = 2_000_000  # bytes of a text ranked at once


class Ranks:
    """Ranks of all strings of some lengths in a batch of bytes, each doubled from shorter ones."""

    def __init__(self, data: np.ndarray):
        data = np.ascontiguousarray(data)
        self.by_size = {8: np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,)).astype(np.uint64)}

    def of(self, size: int) -> np.ndarray:
        """Rank of the string at every position, for a size of 8 or more."""
        if size not in self.by_size:
            half = 8
            while 2 * half < size:
                half *= 2
            rank, further = self.of(half), size - half
            self.by_size[size] = mix(rank[:max(0, len(rank) - further)], rank[further:])
        return self.by_size[size]


def runs_of(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``size`` bytes that share their lowest short string.

    Gives the number of the text, the first start in the batch, the number of
    starts, how far after the first the short string begins, its rank and a rank
    of the whole run.
    """
    count = len(data) - size + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    ranks, place = Ranks(data), np.uint64(32)
    short, full = ranks.of(SHORT), ranks.of(size)
    # High bits order short strings, low bits say where; the first of equals wins.
    lowest = (short >> place << place) | np.arange(len(short), dtype=np.uint64)
    width, reach = size - SHORT + 1, 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < width:
        lowest = np.minimum(lowest[:reach - width], lowest[width - reach:])
    # A run ends where another short string takes over, and with the last start of a text.
    breaks = np.ones(count + 1, bool)
    np.not_equal(lowest[1:], lowest[:-1], out=breaks[1:-1])
    edges = np.concatenate([ends, np.maximum(ends[1:] - size + 1, ends[:-1])])
    breaks[edges[edges < count]] = True
    first = np.flatnonzero(breaks)
    begin, number = first[:-1], np.diff(first)
    text = np.searchsorted(ends, begin, "right") - 1
    inside = begin + size <= ends[text + 1]
    text, begin, number = text[inside], begin[inside], number[inside]
    at = (lowest[begin] & np.uint64(2 ** 32 - 1)).astype(np.int64)
    whole = mix(mix(full[begin], full[begin + number - 1]), number.astype(np.uint64))
    return text, begin, number, at - begin, short[at], whole


def parts_of(data: np.ndarray, ends: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A batch as it is, or one very long text in parts that overlap by less than a string: (offset, bytes, ends)."""
    if len(ends) > 2 or len(data) <= LONGEST:
        yield 0, data, ends
        return
    for at in range(0, len(data) - size + 1, LONGEST):
        part = data[at:at + LONGEST + size - 1]
        yield at, part, np.array([0, len(part)])


def text_runs(texts: DataFrame, size: int, part: int) -> DataFrame:
    """``mark``, ``run`` and ``doc_id`` of the runs of all texts that belong to one part of the marks.

    A run that a text repeats comes once, so that one much repeated line does not fill a partition.
    """
    # Marks only preselect, so 48 bits do: chance matches at worst leave more to compare.

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            for _, data, ends in parts_of(*utf8(batch["text"]), size):
                text, _, _, _, mark, run = runs_of(data, ends, size)
                mark = (mark >> np.uint64(16)).view(np.int64)
                own = np.flatnonzero(mark % PARTS == part)
                own = own[np.sort(np.unique(mix(run[own], text[own].astype(np.uint64)), return_index=True)[1])]
                yield pa.record_batch({"mark": pa.array(mark[own]), "run": pa.array(run[own].view(np.int64)), "doc_id": batch["doc_id"].take(pa.array(text[own]))})

    return texts.mapInArrow(find, "mark long, run long, doc_id long")


def repeated_spans(docs: DataFrame, size: int = 50) -> DataFrame:
    """Spans of bytes that also stand in a document with a smaller id: ``doc_id`` and ``spans``, an array of
    (start, end) that may touch or overlap.

    A byte belongs to a span if some string of ``size`` bytes over it also starts in an earlier document.
    Documents without such spans are left out.
    """
    texts, tables = texts_by_id(docs), WorkTables(docs.sparkSession, "repeated-spans")
    partitions = 2 * texts.rdd.getNumPartitions()
    runs = reduce(DataFrame.union, [tables.write(marked_runs(text_runs(texts, size, part), partitions), f"runs-{part}") for part in range(PARTS)])
    found = tables.write(run_pieces(with_runs(texts, judged_runs(runs), "run", "repeats"), size), "pieces")
    tables.drop(*(f"runs-{part}" for part in range(PARTS)))
    # Runs that differ around the same short string may still share some of their strings.
    pieces = found.where("rank IS NOT NULL")
    shared = tables.write(pieces.join(shared_ranks(pieces, "rank").select("rank").hint("shuffle_hash"), "rank").drop("rank"), "shared-pieces")
    strings = tables.write(string_ranks(with_runs(texts, shared, "start", "number"), size), "strings")
    firsts = tables.write(shared_ranks(strings, "rank"), "firsts")
    single = tables.write(strings.join(firsts.hint("shuffle_hash"), "rank").where(F.col("doc_id") > F.col("low")).select("doc_id", "start"), "single")
    tables.drop("shared-pieces", "strings", "firsts")
    spans = (found.where("rank IS NULL").select("doc_id", "start", (F.col("start") + F.col("number") - 1 + size).alias("end"))
             .union(single.select("doc_id", "start", F.col("start") + size)))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def marked_runs(runs: DataFrame, partitions: int) -> DataFrame:
    """The runs whose mark stands in several documents: ``run``, ``doc_id``, and whether the mark has other runs too (``mixed``).

    Both sides of the join read the same columns by mark, so Spark shuffles the
    runs once for both. Their number of partitions grows with that of the texts,
    so a task never has more marks to group than one partition of texts holds.
    """
    runs = runs.repartition(partitions, "mark")
    marks = (runs.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("run") < F.max("run")).alias("mixed"))
             .where(F.col("low") < F.col("high")).select("mark", "mixed"))
    return runs.join(marks.hint("shuffle_hash"), "mark").drop("mark")


def judged_runs(runs: DataFrame) -> DataFrame:
    """The runs that repeat as a whole (``repeats``) and those that may do so in places."""
    # All strings of a run repeat if the run stands in an earlier document.
    firsts, repeats = runs.groupBy("run").agg(F.min("doc_id").alias("first_id")), F.col("doc_id") > F.col("first_id")
    return runs.join(firsts.hint("shuffle_hash"), "run").where(repeats | F.col("mixed")).select("doc_id", "run", repeats.alias("repeats"))


def shared_ranks(ranked: DataFrame, rank: str) -> DataFrame:
    """The ranks found in more than one document, each with the smallest id."""
    return (ranked.groupBy(rank).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
            .where(F.col("low") < F.col("high")).drop("high"))


def with_runs(texts: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """The texts that have runs, each with an array of them."""
    return texts.join(runs.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("runs")), "doc_id").select("doc_id", "text", "runs")


def unfolded(lists: pa.ListArray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of all runs in a batch: the number of the text, the first start in the batch, and the other columns."""
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    start, *others = (column.to_numpy().astype(np.int64) for column in lists.flatten().flatten())
    return text, start + ends[text], *others


def steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def ranks_at(data: np.ndarray, ends: np.ndarray, size: int, start: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the ``length`` bytes from each ``begin`` on, which lie within the string of ``size`` bytes at ``start``."""
    ranks = np.zeros(len(start), np.uint64)
    for at, part, _ in parts_of(data, ends, size):
        here = slice(None) if len(part) == len(data) else (start >= at) & (start < at + LONGEST)
        ranks[here] = Ranks(part).of(length)[begin[here] - at]
    return ranks


def run_pieces(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``start`` and ``number`` of the given runs: whole if they repeat, else in pieces, with the ``rank`` of
    the bytes that all strings of a piece share.

    Cuts are counted from the mark. Equal strings have it at the same place, so they lie in pieces of equal rank.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            data, ends = utf8(batch["text"])
            parts = [(text, at + begin, number, ahead, run) for at, part, edges in parts_of(data, ends, size)
                     for text, begin, number, ahead, _, run in [runs_of(part, edges, size)]]
            text, begin, number, ahead, run = (np.concatenate(column) for column in zip(*parts, strict=True))
            given = np.repeat(np.arange(batch.num_rows), np.diff(batch["runs"].offsets.to_numpy()))
            known, repeats = (column.to_numpy(zero_copy_only=False) for column in batch["runs"].flatten().flatten())
            known, own = mix(known.view(np.uint64), given.astype(np.uint64)), mix(run, text.astype(np.uint64))
            whole, partly = np.isin(own, known[repeats]), np.isin(own, known[~repeats])
            yield pa.record_batch([pa.nulls(whole.sum(), pa.int64()), batch["doc_id"].take(pa.array(text[whole])),
                                   pa.array((begin - ends[text])[whole]), pa.array(number[whole].astype(np.int32))], names)
            text, begin, number, ahead = (column[partly] for column in (text, begin, number, ahead))
            nearest, farthest = (ahead - number + 1) // PIECE, ahead // PIECE
            counts = farthest - nearest + 1
            run = np.repeat(np.arange(len(begin)), counts)
            common = (begin + ahead)[run] - PIECE * (nearest[run] + steps(counts))
            start = np.maximum(begin[run], common - PIECE + 1)
            end = np.minimum((begin + number)[run], common + 1)
            ranks = ranks_at(data, ends, size, start, common, size - PIECE + 1)
            yield pa.record_batch([pa.array(ranks.view(np.int64)), batch["doc_id"].take(pa.array(text[run])), pa.array(start - ends[text[run]]),
                                   pa.array((end - start).astype(np.int32))], names)

    names = ["rank", "doc_id", "start", "number"]
    return texts.mapInArrow(cut, "rank long, doc_id long, start long, number int")


def string_ranks(texts: DataFrame, size: int) -> DataFrame:
    """``rank``, ``doc_id`` and ``start`` of every string in the given runs of each text."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            data, ends = utf8(batch["text"])
            text, begin, number = unfolded(batch["runs"], ends)
            text, start = np.repeat(text, number), np.repeat(begin, number) + steps(number)
            ranks = ranks_at(data, ends, size, start, start, size)
            yield pa.record_batch([pa.array(ranks.view(np.int64)), batch["doc_id"].take(pa.array(text)), pa.array(start - ends[text])],
                                  ["rank", "doc_id", "start"])

    return texts.mapInArrow(rank, "rank long, doc_id long, start long")


def remove_repeats(docs: DataFrame, size: int = 50, others: bool = False) -> DataFrame:
    """Removes from every document the bytes of its repeated spans.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` (of the remaining bytes) and ``kept``, the remaining
    text; there, a letter goes only if all its bytes do. A missing text counts
    as empty, and texts shorter than ``size`` stay as they are. Strings are
    compared as they stand in the input. Document ids must not repeat.

    Other columns are left out, or come as they are in a struct ``others``. They
    are joined before texts are cut: a join afterwards would shuffle all texts again.
    """
    rows = texts_by_id(docs).join(repeated_spans(docs, size), "doc_id", "left")
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    if others:
        rest = docs.drop("text")
        rows = rows.join(rest.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*rest.columns).alias("others")), "doc_id")
        schema = schema.add("others", rest.schema)
    names = schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_000_000):
            data, ends = utf8(batch["text"])
            lists = batch["spans"]
            spans = lists.flatten()
            shift = np.repeat(ends[:-1], pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            depth = np.bincount(spans.field("start").to_numpy() + shift, minlength=len(data) + 1)
            depth -= np.bincount(spans.field("end").to_numpy() + shift, minlength=len(data) + 1)
            gone = np.cumsum(depth[:-1]) > 0
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            begins[ends[:-1][ends[:-1] < len(data)]] = gone[ends[:-1][ends[:-1] < len(data)]]
            rests = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            partly = ~whole_letters(data, gone)
            kept = [data[a:b][partly[a:b]].tobytes().decode() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(np.diff(ends)), pa.array(sums(gone, ends)), pa.array(sums(begins, ends)),
                 pa.array([sha256(r).hexdigest() for r in rests], pa.string()), pa.array(kept, pa.string()),
                 *([batch["others"]] if others else [])], names)

    return rows.mapInArrow(cut, schema)


def whole_letters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Of the bytes marked as gone, those of letters that go as a whole."""
    if not gone.any():
        return gone
    letter = np.cumsum((data & 0xC0) != 0x80) - 1
    stays = np.bincount(letter[~gone], minlength=letter[-1] + 1) > 0
    return ~stays[letter]
