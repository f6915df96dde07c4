"""Exact token counts of texts and of all their prefixes, without encoding a prefix anew.

For byte-pair vocabularies the last token of a prefix follows from the last
tokens of shorter prefixes: it is the one token that ends there, keeps its own
shape when encoded alone, and does not merge with the token before it. Dynamic
programming over the letters of a word thus gives the count at each prefix.
Words are counted once and remembered (up to 40 letters each); a text's counts
add up over its words, and only the word in which a budget runs out is looked into.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame

from paylens.llm.chunk_ids import LONGEST
from paylens.llm.corpus import slices, texts_by_id

SPACE = "▁"  # how the vocabulary writes a space
LAST = float("inf")
RUNS = re.compile(r"( +)([^ ]*)")


class PrefixCounts:
    """Token counts under a byte-pair vocabulary of the sentencepiece library.

    ``most`` bounds the remembered words and pairs; beyond it they are
    forgotten and counted anew.
    """

    def __init__(self, model: bytes, most: int = 1_200_000):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(self.library.get_piece_size())
               if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        pieces = {self.library.id_to_piece(i): self.library.get_score(i) for i in ids}
        self.letters = {p for p in pieces if len(p) == 1}
        # Runs of spaces merge after everything else and are counted apart.
        self.rank = {p: -score for p, score in pieces.items() if len(p) > 1 and p.strip(SPACE)}
        if any(SPACE in p[1:] for p in self.rank):
            raise ValueError("a piece of this vocabulary reaches across words")
        self.most = most
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, int] = {}
        self.spaces = lru_cache(maxsize=10_000)(self.count_spaces)
        self.edges = lru_cache(maxsize=None)(self.find_edges)
        self.rank = {p: rank for p, rank in self.rank.items() if self.halves(p)}
        self.tails = {p[n:] for p in self.rank for n in range(len(p) - 1)}

    def count_spaces(self, n: int) -> int:
        """Tokens of a run of n spaces with nothing behind it."""
        return len(self.library.encode(" " * (n - 1))) if n > 1 else n

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two symbols whose merge makes this piece, or None if its letters never become one token."""
        symbols = list(piece)
        while len(symbols) > 2:
            ranks = [self.rank.get(a + b, LAST) for a, b in zip(symbols, symbols[1:], strict=False)]
            lowest = min(ranks)
            if lowest == LAST:
                return None
            at = ranks.index(lowest)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return (symbols[0], symbols[1]) if piece in self.rank else None

    def find_edges(self, piece: str) -> tuple[list, list]:
        """What stands at the left and right edge of a piece while it is built: (symbol, rank at which it grows)."""
        if len(piece) == 1:
            return [(piece, LAST)], [(piece, LAST)]
        before, after = self.halves(piece)
        left, right = self.edges(before)[0], self.edges(after)[1]
        grows = self.rank[piece]
        return ([*left[:-1], (left[-1][0], grows), (piece, LAST)], [*right[:-1], (right[-1][0], grows), (piece, LAST)])

    def stay_apart(self, before: str, after: str) -> bool:
        """Whether two neighbouring tokens are never merged across their border."""
        left, right = self.edges(before)[1], self.edges(after)[0]
        i = j = 0
        while True:
            (a, a_grows), (b, b_grows) = left[i], right[j]
            meet = self.rank.get(a + b, LAST)
            if meet < a_grows and meet <= b_grows and meet != LAST:
                return False
            if a_grows == b_grows == LAST:
                return True
            if a_grows <= b_grows:
                i += 1
            else:
                j += 1

    def solve(self, text: str) -> tuple[list[int], list[bool]]:
        """For every n from 1: tokens of text[:n], and whether the first of them is its first letter alone."""
        tokens, begins, alone = [0], [0], [False]
        rank, apart, tails = self.rank, self.apart, self.tails
        for end in range(1, len(text) + 1):
            begin = end - 1
            while begin and text[begin - 1:end] in tails:
                begin -= 1
            for begin in range(begin, end):
                token = text[begin:end]
                if begin + 1 < end and token not in rank:
                    continue
                if not begin:
                    break
                pair = (text[begins[begin]:begin], token)
                stay = apart.get(pair)
                if stay is None:
                    if len(apart) > self.most:
                        apart.clear()
                    stay = apart[pair] = self.stay_apart(*pair)
                if stay:
                    break
            begins.append(begin)
            # A letter outside the vocabulary is written as its bytes.
            tokens.append(tokens[begin] + (1 if begin + 1 < end or token in self.letters else len(token.encode())))
            alone.append(alone[begin] if begin else end == 1)
        return tokens[1:], alone[1:]

    def total(self, words: list[str]) -> int:
        """Tokens of these words with a space before each."""
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > self.most:
                self.known.clear()
                new = set(words)
            for word in new:
                self.known[word] = self.solve(SPACE + word)[0][-1]
        total = sum(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
        return total

    def after_run(self, spaces: int, word: str) -> list[int]:
        """Tokens of several spaces and the first n letters of the word behind them, for every n from 1.

        The last space either joins the word or stays with the others.
        """
        tokens, alone = self.solve(SPACE + word)
        return [t - 1 + self.spaces(spaces) if a else t + self.spaces(spaces - 1)
                for t, a in zip(tokens[1:], alone[1:], strict=True)]

    def run(self, spaces: int, word: str) -> int:
        """Tokens of a run of spaces with the word behind it."""
        if not word:
            return self.spaces(spaces)
        return self.total([word]) if spaces == 1 else self.after_run(spaces, word)[-1]

    def inside(self, spaces: int, word: str) -> list[int]:
        """Tokens of the first n letters of such a run, for every n from 1."""
        begin = [self.spaces(n) for n in range(1, spaces + 1)]
        if not word:
            return begin
        return begin + (self.solve(SPACE + word)[0][1:] if spaces == 1 else self.after_run(spaces, word))

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return self.total(words)
        return sum(self.run(len(spaces), word) for spaces, word in RUNS.findall(" " + " ".join(words)))

    def at_prefixes(self, text: str) -> list[int]:
        """Tokens of text[:n] for every n from 0 to the length of the text."""
        counts, total = [], 0
        for spaces, word in RUNS.findall(" " + text.replace(SPACE, " ")):
            counts += [total + n for n in self.inside(len(spaces), word)]
            total = counts[-1]
        return [0, *counts[1:]]

    def longest_prefix(self, text: str, budget: int) -> int:
        """Length of the longest prefix of at most ``budget`` tokens."""
        tokens, letters = 0, -1  # the space before the text is no letter of it
        for spaces, word in RUNS.findall(" " + text.replace(SPACE, " ")):
            own = self.run(len(spaces), word)
            if tokens + own > budget:
                fits = [n for n, inside in enumerate(self.inside(len(spaces), word), 1) if tokens + inside <= budget]
                return max(letters + max(fits, default=0), 0)
            tokens, letters = tokens + own, letters + len(spaces) + len(word)
        return max(letters, 0)


@lru_cache(maxsize=2)
def prefix_counts(model: bytes) -> PrefixCounts:
    """One set of counts per worker process, so that later tasks find its words again."""
    return PrefixCounts(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Exact token count of every whole text, as the sentencepiece library encodes it.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``
    (more than ``limit`` tokens) and ``fits_chars``, the length of the longest
    prefix that stays within the limit. A missing text counts as empty and has
    no tokens. Other columns are left out; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = prefix_counts(shared.value)
        for batch in slices(batches, 2_000_000):
            texts = batch["text"].to_pylist()
            tokens = list(map(counts.count, texts))
            fits = [len(t) if n <= limit else counts.longest_prefix(t, limit) for t, n in zip(texts, tokens, strict=True)]
            yield pa.record_batch(
                [batch["doc_id"], pa.compute.binary_length(batch["text"]).cast(pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens]), pa.array(fits, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fits_chars"])

    return texts_by_id(docs).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fits_chars long")
