"""Alignment of the tokens that two tokenizers make of the same text.

Both cut the same bytes, so each tokenizer is a sorted list of token ends. The
shorter list drives exponential and then binary search into the longer one.
Where both have an end, a group of tokens closes; the differences between
neighbouring ranks say which tokens overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.byte_pairs import BytePairs
from paylens.llm.chunk_ids import LONGEST
from paylens.llm.corpus import WorkTables, slices, texts_by_id
from paylens.llm.library_ids import library_ids

SPACE = "▁"  # how the piece vocabulary writes a space
COLUMNS = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "a_ids array<int>, b_ids array<int>, times array<int>")


class Pieces:
    """Ids of whole texts under a sentencepiece vocabulary whose pieces stay within words, each distinct word encoded once.

    ``most`` bounds the remembered words.
    """

    def __init__(self, model: bytes, most: int = 500_000):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.library.id_to_piece(n) for n in range(self.library.get_piece_size())]
        if any(SPACE in p.strip(SPACE) or (p.endswith(SPACE) and p.strip(SPACE)) for p in names):
            raise ValueError("a piece of this vocabulary reaches across words")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.library.is_byte(n) else p.replace(SPACE, " ").encode() for n, p in enumerate(names)]
        self.most, self.known = most, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.library.encode(texts, num_threads=1)]

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.most:
            self.known = {}
        # Runs of spaces may join the word behind them, so such texts are encoded whole.
        words = [None if "  " in t or t[:1] == " " or t[-1:] == " " else t.split(" ") for t in texts]
        new = list({w for cut in words if cut for w in cut if w not in self.known})
        self.known.update(zip(new, self.encode(new), strict=True))
        found = [b"".join(map(self.known.__getitem__, cut)) if cut else self.encode([t])[0] for t, cut in zip(texts, words, strict=True)]
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
        return found


def ranks(keys: np.ndarray, ends: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each key the number of ``ends`` below it, searched in growing steps away from ``near``.

    ``ends`` ascend, and the last one is not below any key. All keys take their steps together.
    """
    last = len(ends) - 1
    forward = ends[near] < keys
    low, high = np.where(forward, near + 1, 0), np.where(forward, last, near)
    todo, step = np.arange(len(keys)), 1
    while len(todo):
        at = np.clip(near[todo] + np.where(forward[todo], step, -step), 0, last)
        below = ends[at] < keys[todo]
        low[todo[below]], high[todo[~below]] = at[below] + 1, at[~below]
        todo = todo[(below == forward[todo]) & (0 < at) & (at < last)]
        step *= 2
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        below = ends[middle] < keys[todo]
        low[todo[below]], high[todo[~below]] = middle[below] + 1, middle[~below]
        todo = todo[low[todo] < high[todo]]
    return low


@dataclass
class Overlaps:
    """Tokens of list a and list b that share bytes, link by link, and the last token of each group in both lists."""

    a: np.ndarray
    b: np.ndarray
    a_closes: np.ndarray
    b_closes: np.ndarray


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, a_texts: np.ndarray, b_texts: np.ndarray) -> Overlaps:
    """Overlaps of two lists of token ends that cover the same texts.

    ``a_texts`` and ``b_texts`` number the first token of each text, with the length of the list at the end.
    """
    if len(a_ends) > len(b_ends):
        turned = overlaps(b_ends, a_ends, b_texts, a_texts)
        return Overlaps(turned.b, turned.a, turned.b_closes, turned.a_closes)
    own, other = np.diff(a_texts), np.diff(b_texts)
    text = np.repeat(np.arange(len(own)), own)
    near = b_texts[text] + (np.arange(len(a_ends)) - a_texts[text]) * other[text] // own[text]
    rank = ranks(a_ends, b_ends, near)
    common = b_ends[rank] == a_ends
    first = np.append(0, rank[:-1] + common[:-1])
    count = rank - first + 1
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return Overlaps(np.repeat(np.arange(len(a_ends)), count), np.repeat(first, count) + place, np.flatnonzero(common), rank[common])


class Aligner:
    """Aligns a byte-level vocabulary (a, which sees a space before the text) with a piece vocabulary (b, which adds it)."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a_ids, self.pieces = library_ids(byte_level, plain=True), Pieces(pieces)
        pairs = BytePairs(byte_level)
        ends = pairs.piece_ends
        a_bytes = [pairs.piece_bytes[s:e].tobytes() for s, e in zip(ends[:-1], ends[1:], strict=True)]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(self.pieces.bytes, pa.large_binary())
        a, b = range(len(a_bytes)), range(len(self.pieces.bytes))
        # Each id as text with the sign behind it: within its group, then at the end of its group's list.
        self.names = pa.array([f"{n}{sign}" for numbers, signs in ((a, ",|"), (b, ",;")) for sign in signs for n in numbers], pa.large_string())

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Columns ``n_a`` to ``times`` for these texts."""
        ids = [[np.frombuffer(i, "<u4") for i in found] for found in (self.a_ids.ids([" " + t for t in texts]), self.pieces.ids(texts))]
        spaced = [b" " + t.encode() for t in texts]
        whole = np.array([bool(t) for t in texts], bool)
        for found, pieces in zip(ids, (self.a_bytes, self.b_bytes), strict=True):
            whole &= [b == s for b, s in zip(joined(found, pieces), spaced, strict=True)]
        kept = np.flatnonzero(whole)
        a, b = ([found[n] for n in kept] for found in ids)
        a_texts, b_texts = (np.cumsum([0, *map(len, found)]) for found in (a, b))
        n_groups, n_links = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        n_a, n_b = n_groups.copy(), n_groups.copy()
        groups, linked = np.full(len(texts), "", object), np.zeros(len(texts) + 1, np.int64)
        a_linked = b_linked = times = np.zeros(0, np.int64)
        if len(kept):
            a, b = (np.concatenate(found).astype(np.int64) for found in (a, b))
            a_ends, b_ends = (np.cumsum(pa.compute.binary_length(p).to_numpy()[i]) for p, i in ((self.a_bytes, a), (self.b_bytes, b)))
            links = overlaps(a_ends, b_ends, a_texts, b_texts)
            n_a[kept], n_b[kept] = np.diff(a_texts), np.diff(b_texts)
            n_groups[kept] = np.diff(np.searchsorted(links.a_closes, a_texts))
            text = np.searchsorted(a_texts, links.a, "right") - 1
            n_links[kept] = np.bincount(text, minlength=len(kept))
            groups[kept] = self.written_groups(a, b, links, a_texts + b_texts)
            keys, times = np.unique((text * len(self.b_bytes) + b[links.b]) * len(self.a_bytes) + a[links.a], return_counts=True)
            a_linked, rest = keys % len(self.a_bytes), keys // len(self.a_bytes)
            b_linked = rest % len(self.b_bytes)
            linked[kept + 1] = np.bincount(rest // len(self.b_bytes), minlength=len(kept))
        ends = pa.array(np.cumsum(linked), pa.int32())
        return [*map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(groups, pa.string()),
                *(pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (a_linked, b_linked, times))]

    def written_groups(self, a: np.ndarray, b: np.ndarray, links: Overlaps, texts: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a_before, b_before = (np.append(0, closes + 1) for closes in (links.a_closes, links.b_closes))
        a_group, b_group = (np.repeat(np.arange(len(before) - 1), np.diff(before)) for before in (a_before, b_before))
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + b_before[a_group]] = a + len(self.a_bytes) * np.isin(np.arange(len(a)), links.a_closes, assume_unique=True)
        names[np.arange(len(b)) + a_before[b_group + 1]] = (
            2 * len(self.a_bytes) + b + len(self.b_bytes) * np.isin(np.arange(len(b)), links.b_closes, assume_unique=True))
        _, ends, data = self.names.take(pa.array(names)).buffers()
        cuts, data = np.frombuffer(ends, np.int64)[texts], data.to_pybytes()
        return [data[s:e - 1].decode() for s, e in zip(cuts[:-1], cuts[1:], strict=True)]


def joined(ids: list[np.ndarray], pieces: pa.Array) -> list[bytes]:
    """The bytes that the tokens of each text make together."""
    _, ends, data = pieces.take(pa.array(np.concatenate([*ids, np.zeros(1, np.int64)]))).buffers()
    cuts, data = np.frombuffer(ends, np.int64)[np.cumsum([0, *map(len, ids)])], data.to_pybytes()
    return [data[s:e] for s, e in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """One aligner per worker process, so that later tasks find its words again."""
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Aligns the tokens of every whole text under two vocabularies: byte-level (a) and sentencepiece (b).

    A text's tokens fall into groups at the places where both end a token; two
    tokens are linked where they share bytes. Returns ``row`` (names the row),
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``), and the distinct linked pairs ``a_ids`` and
    ``b_ids`` with their number of links, ``times``. Strings of special tokens
    are ordinary text. Missing and empty texts, and those whose tokens don't add
    up to a space and the text, have no tokens. Other columns are left out;
    repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = aligner(*shared.value), TaskContext.get().partitionId() << 33
        for batch in slices(batches, 1_000_000):
            rows = pa.array(np.arange(row, row + batch.num_rows))
            yield pa.record_batch([rows, batch["doc_id"], *pair.align(batch["text"].to_pylist())], [c.split()[0] for c in COLUMNS.split(", ")])
            row += batch.num_rows

    return texts_by_id(docs).mapInArrow(align, COLUMNS)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds how common a document's links are to rows of ``align_tokens``.

    A pair of ids counts as many links as hold it in all documents. ``n_best``
    is the number of links whose pair is its b id's most common one (or one of
    several), ``count_sum`` the sum of the counts over all links. The linked
    pairs themselves are left out.
    """
    tables = WorkTables(aligned.sparkSession, "token-alignment")
    aligned = tables.write(aligned, "documents")
    links = aligned.select("row", F.explode(F.arrays_zip("a_ids", "b_ids", "times")).alias("link")).select("row", "link.*")
    counts = tables.write(links.groupBy("a_ids", "b_ids").agg(F.sum("times").alias("count")), "counts")
    highest = counts.groupBy("b_ids").agg(F.max("count").alias("highest"))
    # Vocabularies bound the pairs, not the corpus; Spark broadcasts the table where its files are small.
    judged = tables.write(counts.join(highest, "b_ids").select("a_ids", "b_ids", "count", (F.col("count") == F.col("highest")).alias("best")), "judged")
    sums = links.join(judged, ["a_ids", "b_ids"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.drop("a_ids", "b_ids", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
