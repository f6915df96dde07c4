"""Byte-pair encoding and decoding of texts, merging the words of a batch together in numpy.

The symbols of many words lie in one flat array. Each round looks up the rank
of every neighbouring pair by binary search over the sorted pair keys, merges
the lowest-ranked pair of each word wherever it occurs in that word, and goes
on until no word has a pair left to merge.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from paylens.llm.chunk_ids import ChunkIds
from paylens.llm.corpus import slices, texts_by_id

# How byte-level tokenizers cut a text into words: contractions, letters, digits and other
# signs (each with one leading space), and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.int32(2**31 - 1)


def printable_bytes() -> dict[str, int]:
    """The letter by which a byte-level vocabulary file writes each byte.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class BytePairs:
    """A byte-level vocabulary with its merges, from the JSON of a tokenizer file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        vocab, letters = spec["model"]["vocab"], printable_bytes()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*vocab.values(), *added.values()]) + 1
        pieces = [b""] * self.size
        for piece, number in vocab.items():
            pieces[number] = bytes(map(letters.__getitem__, piece)) if all(c in letters for c in piece) else piece.encode()
        for piece, number in added.items():
            pieces[number] = piece.encode()
        self.symbol_of_byte = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.symbol_of_byte[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_ends = np.cumsum([0, *map(len, pieces)])
        self.added = added
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words = regex.compile(WORDS)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, NEVER for pairs that do not merge."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word (no empty ones), as little-endian unsigned 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol_of_byte[np.frombuffer(b"".join(words), np.uint8)]
        names = np.arange(len(words))
        ranks = self.pair_ranks(symbols, lengths)
        done_symbols, done_names = [], []
        while len(names):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            over = lowest == NEVER
            if over.any():
                gone = np.repeat(over, lengths)
                done_symbols.append(symbols[gone])
                done_names.append(np.repeat(names[over], lengths[over]))
                symbols, ranks = symbols[~gone], ranks[~gone]
                names, lengths, lowest = names[~over], lengths[~over], lowest[~over]
                if not len(names):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # Of overlapping pairs, as in "aaa", the left one merges: every second of a run.
            follows = np.diff(at, prepend=-2) == 1
            if follows.any():
                begins = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - begins) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            word_of = np.repeat(np.arange(len(names)), lengths)
            lengths = lengths - np.bincount(word_of[at], minlength=len(names))
            at = at - np.arange(len(at))
            symbols, ranks, word_of = symbols[kept], ranks[kept], word_of[kept]
            for place in (at, at[at > 0] - 1):
                last = (place + 1 >= len(symbols)) | (word_of[np.minimum(place + 1, len(symbols) - 1)] != word_of[place])
                ranks[place] = np.where(last, NEVER, self.rank_of(symbols[place], symbols[np.minimum(place + 1, len(symbols) - 1)]))
        names, symbols = np.concatenate(done_names), np.concatenate(done_symbols)
        order = np.argsort(names, kind="stable")
        ends = 4 * np.cumsum(np.bincount(names, minlength=len(words)))
        packed = symbols[order].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def pair_ranks(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ranks = np.full(len(symbols), NEVER, np.int32)
        ranks[:-1] = self.rank_of(symbols[:-1], symbols[1:])
        ranks[np.cumsum(lengths) - 1] = NEVER
        return ranks

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. Added tokens written out in a text get their own id."""
        cut: list[list[bytes | int]] = []
        for text in texts:
            runs = self.specials.split(text) if self.specials else [text]
            cut.append([])
            for n, run in enumerate(runs):
                cut[-1] += [self.added[run]] if n % 2 else [w.encode() for w in self.words.findall(run)]
        words = list({w for pieces in cut for w in pieces if isinstance(w, bytes)})
        ids = dict(zip(words, self.merge(words), strict=True)) if words else {}
        return [b"".join(ids[w] if isinstance(w, bytes) else w.to_bytes(4, "little") for w in pieces) for pieces in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        begins, ends = self.piece_ends[ids], self.piece_ends[ids + 1]
        sizes = ends - begins
        place = np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
        return self.piece_bytes[place].tobytes()


@lru_cache(maxsize=2)
def byte_pairs(tokenizer: bytes) -> tuple[BytePairs, ChunkIds]:
    """One vocabulary and its remembered words per worker process, so that later tasks find them again."""
    pairs = BytePairs(tokenizer)
    return pairs, ChunkIds(pairs.encode)


def encode_texts(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers).

    A missing text counts as empty and has no ids. Other columns are left out;
    repeated rows stay repeated. The result equals the tokenizer library's own,
    without added special tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, known = byte_pairs(shared.value)
        for batch in slices(batches, 2_000_000):
            ids = pa.array(known.ids(batch["text"].to_pylist()), pa.binary())
            yield pa.record_batch([batch["doc_id"], ids], ["doc_id", "ids"])

    return texts_by_id(docs).mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: bytes) -> DataFrame:
    """Adds ``text``, the text that ``ids`` stands for; bytes that are no UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = byte_pairs(shared.value)
        for batch in slices(batches, 2_000_000, "ids"):
            texts = [pairs.decode(np.frombuffer(i, "<u4")).decode("utf-8", "replace") for i in batch["ids"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
