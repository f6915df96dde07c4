"""Groups words with their misspellings: words of a corpus that differ by one letter.

Of two words that differ by one letter, one half of the shorter is intact, at
its own end of both. So the vocabulary is dealt out by halves, and each task
searches a bidirectional index of its words: one half is matched exactly, then
the search goes on across the other half and allows one error. A search state is
a range of suffix ranks (rows of the Burrows-Wheeler transform) in the index that
reads towards the error.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.corpus import WorkTables, texts_by_id

LETTERS = "a-zÀ-ÿ"
ROWS_PER_TASK = 200_000
MOST_ALIKE = 100_000  # words with the same half in one index
NO_WORD = -1


def letter_runs(docs: DataFrame, least: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the whole texts, A to Z in lower case, at least ``least`` letters long."""
    words = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), f"[^{LETTERS}]+")
    return texts_by_id(docs).select("doc_id", F.explode(words).alias("word")).where(F.length("word") >= least)


def count_words(words: DataFrame, least: int = 7, seen: int = 2) -> DataFrame:
    """``word`` and its number of rows ``n``, for words of at least ``least`` letters found at least ``seen`` times."""
    return words.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= seen)


class WordIndex:
    """Suffix-rank index of distinct words, each ended by a delimiter (letter 0). Searches extend to the left."""

    def __init__(self, letters: np.ndarray, ends: np.ndarray):
        """``letters`` are those of all words, from 1 on and without delimiters; ``ends`` begins with 0."""
        count, sizes = len(ends) - 1, np.diff(ends)
        word = np.repeat(np.arange(count), sizes + 1)
        begins = ends[:-1] + np.arange(count)
        text = np.zeros(len(letters) + count, np.int64)
        text[np.arange(len(letters)) + np.repeat(np.arange(count), sizes)] = letters
        self.letters = int(letters.max()) + 1
        order = suffix_order(text, np.repeat(begins + sizes, sizes + 1))
        before = text[order - 1]
        before[np.isin(order, begins, assume_unique=True)] = 0
        self.before, self.size = before, len(text)
        # Sorted by letter and rank: the place of a key is the rank that a suffix gets when that letter is put before it.
        self.keys = np.sort(before * (self.size + 1) + np.arange(self.size))
        self.wholes = np.flatnonzero(before == 0)  # ranks of suffixes that are whole words
        self.whole_words = word[order[self.wholes]]
        same = np.argsort(before, kind="stable")
        self.previous = np.full(self.size, -1)  # the rank before with the same letter
        self.previous[same[1:]] = np.where(before[same[1:]] == before[same[:-1]], same[:-1], -1)
        self.all = count  # the ranks below are those of the delimiters

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of suffixes that have this letter before those ranked from ``low`` to ``high``."""
        first = letter * (self.size + 1)
        return np.searchsorted(self.keys, first + low), np.searchsorted(self.keys, first + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every range with each letter that stands before it: number of the range, and letter."""
        wide = np.flatnonzero(high - low > self.letters)
        narrow = np.flatnonzero(high - low <= self.letters)
        width = high[narrow] - low[narrow]
        of = np.repeat(narrow, width)
        rank = np.arange(len(of)) - np.repeat(np.cumsum(width) - width, width) + low[of]
        new = (self.previous[rank] < low[of]) & (self.before[rank] > 0)
        return (np.concatenate([of[new], np.repeat(wide, self.letters - 1)]),
                np.concatenate([self.before[rank[new]], np.tile(np.arange(1, self.letters), len(wide))]))

    def word_at(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that is as long as what was matched, or NO_WORD."""
        at = np.searchsorted(self.wholes, low)
        found = np.append(self.wholes, self.size)[at] < high
        return np.where(found, np.append(self.whole_words, NO_WORD)[at], NO_WORD)

    def one_error(self, words: np.ndarray, exact: int, middle: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word and an indexed word that ends with the same ``exact`` letters and has one letter replaced or added before them.

        ``words`` holds the letters of words of one length, a row for each;
        letters outside the index are 0. ``middle`` says whether a letter added
        right before the exact part counts. Returns row numbers and indexed words.
        """
        size, row = words.shape[1], np.arange(len(words))
        low, high = np.zeros(len(row), np.int64), np.full(len(row), self.all)
        for n in range(size - 1, size - exact - 1, -1):
            row, low, high = self.step(words, n, row, low, high)
        wrong = [np.zeros(0, np.int64)] * 3  # rows and ranges that had their error
        for n in range(size - exact, -1, -1):  # letters from n on are matched
            of, letter = self.letters_before(low, high)
            ranges = self.extend(letter, low[of], high[of])
            some = ranges[0] < ranges[1]
            of, letter, changed = row[of[some]], letter[some], [r[some] for r in ranges]
            if n < size - exact or middle:  # one of several equal letters in a row may be the added one: take the last
                added = (letter != words[of, n]) | (n == size - exact)
                wrong = [np.concatenate(c) for c in zip(wrong, (of[added], changed[0][added], changed[1][added]), strict=True)]
            if n:
                wrong = self.step(words, n - 1, *wrong)
                other = letter != words[of, n - 1]
                wrong = [np.concatenate(c) for c in zip(wrong, (of[other], changed[0][other], changed[1][other]), strict=True)]
                row, low, high = self.step(words, n - 1, row, low, high)
        found = self.word_at(*wrong[1:])
        return wrong[0][found != NO_WORD], found[found != NO_WORD]

    def step(self, words: np.ndarray, n: int, row: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches letter ``n`` of each row's word and drops the rows that have no match left."""
        letter = words[row, n]
        low, high = self.extend(letter, low, high)
        some = (low < high) & (letter > 0)
        return row[some], low[some], high[some]


def suffix_order(text: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that begin there and end at the delimiter ``last``; equal ones by position.

    The first sort covers as many letters as fit a key, each later one twice as many.
    """
    bits = int(text.max()).bit_length()
    covered, here, key = 63 // bits, np.arange(len(text)), np.zeros(len(text), np.int64)
    for n in range(covered):
        key = (key << bits) | np.where(here + n < last, text[np.minimum(here + n, len(text) - 1)], 0)
    while True:
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) != 0
        if covered > (last - here).max() or new.all():
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(new)
        key = rank * (len(text) + 1) + np.where(here + covered < last, rank[np.minimum(here + covered, len(text) - 1)], 0)
        covered *= 2


def find_near(words: list[str], asked: np.ndarray, front: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different words, as numbers in the list, of which the second is the first with one letter replaced or added.

    The words are distinct. ``asked`` marks those to search for. Their front half stays as it is if ``front``, else their back half.
    """
    points = np.frombuffer("".join(w[::-1] if front else w for w in words).encode("utf-32-le"), "<u4")
    letters = np.unique(points, return_inverse=True)[1] + 1
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.append(0, np.cumsum(sizes))
    index, pairs = WordIndex(letters, ends), []
    for size in np.unique(sizes[asked]).tolist():
        chosen = np.flatnonzero(asked & (sizes == size))
        row, near = index.one_error(letters[ends[chosen][:, None] + np.arange(size)], size // 2 if front else size - size // 2, middle=front)
        pairs.append((chosen[row], near))
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.zeros(0, np.int64),) * 2


def near_words(counts: DataFrame) -> DataFrame:
    """Every pair of words that differ by exactly one inserted, deleted or replaced letter, both ways round: ``word``, ``near``, ``near_n``.

    Takes distinct words (``word``, ``n``) of at least two letters. Each word is
    listed under both of its halves, for partners of its own length and for
    those one letter shorter. Where very many words share a half, they are dealt
    out to several indexes, and each is searched for in all of these.
    """
    shorter, half = F.explode(F.array(F.length("word"), F.length("word") - 1)), F.floor(F.col("shorter") / 2).cast("int")
    listed = counts.select("word", "n", shorter.alias("shorter")).select(
        "word", "n", (F.length("word") == F.col("shorter")).alias("asked"), F.explode(F.array(F.lit(True), F.lit(False))).alias("front"), "shorter")
    listed = listed.select("word", "n", "asked", "front", F.xxhash64(
        "front", "shorter", F.when(F.col("front"), F.col("word").substr(F.lit(1), half))
        .otherwise(F.col("word").substr(F.length("word") - F.col("shorter") + half + 1, F.col("shorter") - half))).alias("half"))
    tables = WorkTables(counts.sparkSession, "spelling-variants")
    listed = tables.write(listed, "halves")
    large = listed.groupBy("half").agg(F.ceil(F.count("*") / MOST_ALIKE).cast("int").alias("indexes")).where("indexes > 1")
    listed = listed.join(tables.write(large, "large-halves"), "half", "left").withColumn("indexes", F.coalesce("indexes", F.lit(1)))
    listed = (listed.withColumn("index", F.explode(F.sequence(F.lit(0), F.col("indexes") - 1)))
              .withColumn("held", F.pmod(F.xxhash64("word"), "indexes") == F.col("index")).where("held or asked"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).to_pandas()
        for front, side in rows.groupby("front"):
            # A word may be listed here under several halves; one entry is enough.
            side = side.groupby("word", as_index=False).agg({"n": "first", "asked": "max"})
            first, second = find_near(side["word"].tolist(), side["asked"].to_numpy(bool), front)
            longer = side["word"].str.len().to_numpy()
            turned = longer[first] < longer[second]  # words of one length find each other
            a, b = np.append(first, second[turned]), np.append(second, first[turned])
            yield pa.record_batch([pa.array(side["word"].to_numpy()[a], pa.string()), pa.array(side["word"].to_numpy()[b], pa.string()),
                                   pa.array(side["n"].to_numpy()[b])], ["word", "near", "near_n"])

    tasks = max(1, -(-4 * counts.count() // ROWS_PER_TASK))
    found = listed.select("word", "n", "asked", "front", "half", "index").repartition(tasks, "half", "index").mapInArrow(
        search, "word string, near string, near_n long")
    return found.distinct()  # a word in several indexes may be found again


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """Groups words under the common spelling that they seem to be misspellings of.

    Takes distinct words with their number of occurrences (``word``, ``n``). A
    word's ``form`` is its most frequent near word (the first in code-point order
    among equals) if that is at least ``times`` as frequent, and ``form_n`` its
    count; both are null otherwise. ``root`` is the last word reached from form
    to form, or the word itself. ``n_near`` counts the near words. Other columns
    are left out; an empty table gives no rows.
    """
    tables = WorkTables(counts.sparkSession, "spelling-variants")
    counts = tables.write(counts.select("word", F.col("n").cast("long").alias("n")), "words")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    common = -F.col("best")["col1"] >= times * F.col("n")
    words = tables.write(counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("best")["near"]).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best")["col1"]).alias("form_n")), "forms")
    # Counts grow at every step from form to form, so a path is short; each pass doubles the steps taken.
    roots, passes = tables.write(words.where("form is not null").select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        passes += 1
        roots = tables.write(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{passes}")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
