"""Token ids of whole texts, put together from the ids of their words.

Byte-pair tokenizers first cut a text at white space and merge inside the
pieces only, so a word always gets the same ids. Corpora repeat their words:
each distinct word is encoded once and remembered, up to a bound.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space with white space on both sides (or none after it) is not always where a tokenizer cuts;
# the separators U+001C to U+001F are white space for Python only.
UNEVEN = re.compile(r"\s (?:\s|\Z)|[\x1c-\x1f]")
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
UNEVEN_ARROW = rf"{SPACE} (?:{SPACE}|\z)|[\x1c-\x1f]"  # the same for Arrow, whose \s is ASCII only
SEPARATORS = re.compile(r"[\x1c-\x1f]")
RUNS = re.compile(r"\s*\S+|\s+")
PUNCTUATED = re.compile(r"( ?[^\W\d_]+)([!#$%&()*+,\-./:;=?@\[\]^_`{}~\"]+)")
LONGEST = 40  # letters of a remembered chunk; a text without spaces is one long chunk


class ChunkIds:
    """Ids of texts as bytes (little-endian unsigned 32-bit integers), by way of remembered words.

    ``encode`` turns a list of strings into a list of such bytes. ``most`` bounds
    the remembered words, of at most 40 letters each; beyond it they are forgotten
    and encoded anew. ``fold`` marks a tokenizer that lowers case, so words that
    differ in ASCII case share an entry. ``one_space`` marks one that reads any
    white space as a space.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = 1_200_000, fold: bool = False, one_space: bool = False):
        self.encode, self.most, self.fold, self.one_space = encode, most, fold, one_space
        self.first: dict[str, bytes] = {"": b""}  # chunks as they stand
        self.spaced: dict[str, bytes] = {}  # chunks behind one space, kept without it
        self.long: list[tuple[dict[str, bytes], str]] = []  # chunks to forget after this batch

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. New words of all the texts are encoded together."""
        if len(self.first) + len(self.spaced) > self.most:
            self.first, self.spaced = {"": b""}, {}
        cuts = [self.chunks(text) for text in texts]
        for known, which, before in ((self.first, 0, ""), (self.spaced, 1, " ")):
            new = set(chain.from_iterable(cut[which] for cut in cuts)).difference(known)
            if new:
                self.learn(known, new, before)
        first, spaced = self.first.__getitem__, self.spaced.__getitem__
        ids = [b"".join([*map(first, plain), *map(spaced, rest)]) for plain, rest in cuts]
        self.forget_long()
        return ids

    def ended(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``joined``, with ``end_id`` behind the ids of each text."""
        ids, starts = self.joined(texts)
        return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))

    def joined(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text begins in it (one more at the end).

        Gives the same ids as ``ids``. Arrow cuts the texts and numbers their words,
        so Python looks up each distinct word of the texts once. No text may be null.
        """
        if self.one_space:
            texts = pc.replace_substring(texts, "\n", " ")
        uneven = pc.match_substring_regex(texts, UNEVEN_ARROW)
        cut = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        starts = cut.offsets.to_numpy()
        coded = cut.values.dictionary_encode()
        words, order = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
        heads = [words[n] for n in order[starts[:-1]]]  # first chunks stand behind no space
        for n in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)):
            heads[n] = texts[n].as_py()
        heads = self.ids(heads)
        new = {word for word in words if word not in self.spaced}
        if new:
            self.learn(self.spaced, new, " ")
        order[starts[:-1]] = len(words) + np.arange(len(heads))
        found = pa.array([*map(self.spaced.__getitem__, words), *heads], pa.large_binary()).take(pa.array(order))
        self.forget_long()
        _, ends, data = found.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(found) + 1]
        return np.frombuffer(data, "<u4", ends[-1] // 4), ends[starts] // 4

    def forget_long(self) -> None:
        for known, chunk in self.long:
            known.pop(chunk, None)
        self.long = []

    def chunks(self, text: str) -> tuple[list[str], list[str]]:
        """The text cut into chunks: those kept as they stand, then those that follow one space each."""
        if UNEVEN.search(text):
            return ([text] if SEPARATORS.search(text) else RUNS.findall(text)), []
        head, *rest = text.split(" ")
        return [head], rest

    def learn(self, known: dict[str, bytes], chunks: set[str], before: str) -> None:
        """Encode new chunks; letters followed by punctuation are two pieces of their own."""
        words, tails = {}, {}  # of chunks that are not a word themselves
        for chunk in chunks:
            word = chunk
            # The lower case of this letter ends in an accent, which joins the punctuation.
            if not chunk.isalpha() and "İ" not in chunk:
                match = PUNCTUATED.fullmatch(chunk)
                if match:
                    word, tails[chunk] = match.groups()
            if self.fold and word.isascii() and word.isalpha():
                word = word.lower()
            if word is not chunk:
                words[chunk] = word
        new = [w for w in {*(chunks - words.keys()), *words.values()} if w not in known]
        known.update(zip(new, self.encode([before + w for w in new] if before else new), strict=True))
        ends = [t for t in set(tails.values()) if t not in self.first]
        self.first.update(zip(ends, self.encode(ends), strict=True))
        for chunk, word in words.items():
            known[chunk] = known[word] + self.first[tails[chunk]] if chunk in tails else known[word]
        self.long += [(known, c) for c in (*chunks, *new) if len(c) > LONGEST] + [(self.first, t) for t in ends if len(t) > LONGEST]
