"""Packing of tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, number of documents, and attention
cost (the sum of squared piece lengths). Pieces are placed longest
first, each into the open sequence that has room under every capacity and
suits it best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.chunk_ids import ChunkIds
from paylens.llm.corpus import slices, texts_by_id, written
from paylens.llm.library_ids import library_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECES_PER_TASK = 50_000


def best_fit(sizes: np.ndarray, capacities: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """Sequence number of each item; ``sizes`` has a row for each item and a column for each capacity.

    Items come in the order given. Among the sequences with room under every
    capacity, ``norm`` picks the one whose weighted residual is smallest after
    placing, and ``dot`` the one whose residual points most where the item is
    large. Ties go to the sequence opened first.
    """
    share = sizes / capacities
    left = np.empty((len(capacities), max(1, len(sizes))))
    names = np.empty(left.shape[1], np.int64)
    least = np.minimum.accumulate(share[::-1], axis=0)[::-1] if len(share) else share
    chosen = np.empty(len(sizes), np.int64)
    opened = live = 0
    slack = 1e-9
    for n, item in enumerate(share):
        if n % 512 == 0:  # sequences too full for anything still to come are closed
            open_ = (left[:, :live] >= least[n][:, None] - slack).all(axis=0)
            kept = int(open_.sum())
            left[:, :kept], names[:kept] = left[:, :live][:, open_], names[:live][open_]
            live = kept
        need = item - slack
        room = np.flatnonzero(left[0, :live] >= need[0])
        for row, size in zip(left[1:], need[1:], strict=True):
            room = room[row[room] >= size]
        if len(room):
            rest = left[:, room]
            score = weights @ (rest - item[:, None]) ** 2 if rule == "norm" else -(weights * item) @ rest
            at = room[np.argmin(score)]
        else:
            at, live = live, live + 1
            left[:, at], names[at] = 1.0, opened
            opened += 1
        left[:, at] -= item
        chosen[n] = names[at]
    return chosen


def cut_texts(docs: pa.RecordBatch, known: ChunkIds, capacity: int, end_id: int) -> pa.RecordBatch:
    """The pieces of some documents, as ``token_pieces`` describes them."""
    ids, starts = known.ended(docs["text"], end_id)
    starts, rows = starts.tolist(), []
    for doc_id, first, last in zip(docs["doc_id"].to_pylist(), starts[:-1], starts[1:], strict=True):
        total, start = last - first, 0
        for piece, stop in enumerate(range(total % capacity or capacity, total + 1, capacity)):
            rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[first + start:first + stop])))
            start = stop
    columns = [pa.array(c, t) for c, t in zip(
        zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int, end_id: int) -> DataFrame:
    """Documents as token runs of at most ``capacity``: where each starts, its length and a checksum of its ids.

    Only longer documents are cut; the first piece takes what is over.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = library_ids(shared.value)
        for batch in slices(batches, 2_000_000):
            yield cut_texts(batch, known, capacity, end_id)

    return texts_by_id(docs).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: int, max_documents: int | None = None, max_attention: int | None = None,
         weights: tuple[float, float, float] = (1.0, 1.0, 1.0), rule: str = "norm") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to token pieces.

    ``max_documents`` bounds the pieces of a sequence and ``max_attention`` the
    sum of their squared lengths; None stands for the most that ``capacity``
    tokens can reach, which keeps no piece out. Pieces are
    dealt out by hash to tasks of about 50,000, each of which packs its own, so
    the result has at most a few half-empty sequences per task.
    """
    capacities = np.array([capacity, max_documents or capacity, max_attention or capacity ** 2], float)
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        length = table["length"].to_numpy()
        sizes = np.stack([length, np.ones_like(length), length ** 2], axis=1)
        sequence = best_fit(sizes, capacities, np.array(weights), rule)
        order = np.argsort(sequence, kind="stable")
        table, sequence, length = table.take(pa.array(order)), sequence[order], length[order]
        before = np.cumsum(length) - length
        first = np.flatnonzero(np.diff(sequence, prepend=-1))
        offset = before - np.repeat(before[first], np.diff(np.append(first, len(sequence))))
        sequence = sequence + (TaskContext.get().partitionId() << 32)
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.combine_chunks().to_batches()

    return (pieces.select("doc_id", "piece", "start", "length", "ids_crc32").repartition(tasks, "doc_id", "piece")
            .mapInArrow(place, PIECES + ", sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = 2048, end_id: int = 0,
                   max_documents: int | None = None, max_attention: int | None = None) -> DataFrame:
    """Tokenizes whole documents, ends each with ``end_id`` and packs them into sequences.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A missing or empty text is a
    piece of one token. Other columns are left out; repeated rows are packed as
    often as they come.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity, end_id), "packing")
    return pack(pieces, capacity, max_documents, max_attention)


def sequences(docs: DataFrame, packed: DataFrame, tokenizer: bytes, end_id: int = 0) -> DataFrame:
    """The token ids of each packed sequence: ``sequence_id`` and ``ids`` (little-endian unsigned 32-bit integers).

    Needs ids that name one document each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = library_ids(shared.value), int(end_id).to_bytes(4, "little")
        for batch in slices(batches, 2_000_000):
            ids = pa.array([ids + end for ids in known.ids(batch["text"].to_pylist())], pa.binary())
            yield pa.record_batch([batch["doc_id"], ids], ["doc_id", "all_ids"])

    encoded = texts_by_id(docs).mapInArrow(encode, "doc_id long, all_ids binary")
    own = F.substring(F.col("all_ids"), (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return (packed.join(encoded, "doc_id").groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", own.alias("ids")))).alias("runs"))
            .select("sequence_id", F.aggregate("runs", F.lit(b""), lambda all_, run: F.concat(all_, run["ids"])).alias("ids")))
