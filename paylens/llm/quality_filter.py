"""Quality rules for documents: fixed counts, and a classifier of hashed word and character n-grams.

The classifier is a logistic regression trained on labelled documents. Its
output is calibrated to a probability and compared with a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.corpus import slices, texts_by_id, utf8
from paylens.llm.features import class_sample, grams, sparse_features, word_grams
from paylens.llm.hashing import WHITE, mix, sums, windows, words_of

BUCKETS = 1 << 18
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SPACES = b" \t\n\r\x0b\x0c"


def quality_grams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One and two words, and two to four bytes."""
    words, chars = word_grams(data, ends, (1, 2)), grams(data, ends, (2, 3, 4))
    return np.concatenate([words[0], chars[0]]), np.concatenate([words[1], chars[1]])


@dataclass
class QualityModel:
    """Weights by bucket; the probability of good text is 1 / (1 + exp(-(slope * score + shift)))."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes, texts = quality_grams(data, ends)
        number = np.bincount(texts, minlength=len(ends) - 1)
        total = np.bincount(texts, self.weights[(hashes % np.uint64(BUCKETS)).astype(np.int64)], len(ends) - 1)
        return sigmoid(self.slope * total / np.maximum(number, 1) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000, epochs: int = 8) -> QualityModel:
    """Fits the classifier on about ``per_class`` documents of each quality label (0 or 1).

    Rows are picked by a hash of ``doc_id``. A fifth of them calibrates the
    output, weighted so that it fits the share of each label among all labelled
    rows. With no labelled documents, or only one kind, the model keeps all.
    """
    labelled = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    chosen, counts = class_sample(labelled, "quality", per_class)
    sample = sparse_features(texts_by_id(docs).join(F.broadcast(chosen), "doc_id"), "quality", quality_grams, BUCKETS)
    sample = sorted(((int(y), b, n / max(1.0, n.sum()), held) for y, b, n, held in sample), key=lambda r: (len(r[1]), r[1].tobytes()))
    kinds = {y for y, *_ in sample}
    if len(kinds) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), 1.0, 50.0)
    weights, squares, bias = np.zeros(BUCKETS, np.float32), np.full(BUCKETS, 1e-8, np.float32), 0.0
    of_kind = {y: sum(r[0] == y and not r[3] for r in sample) for y in kinds}
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for row in order.permutation(len(sample)):
            good, bucket, share, held = sample[row]
            if held:
                continue
            error = (sigmoid(weights[bucket] @ share + bias) - good) * len(sample) / (2 * max(1, of_kind[good]))
            slope = error * share
            squares[bucket] += slope ** 2
            weights[bucket] -= 0.5 * slope / np.sqrt(squares[bucket])
            bias -= 0.01 * error
    judged = [r for r in sample if r[3]] if len({r[0] for r in sample if r[3]}) == 2 else sample
    return QualityModel(weights, *calibrate(
        np.array([weights[b] @ n for _, b, n, _ in judged]), np.array([y for y, *_ in judged]), counts))


def calibrate(scores: np.ndarray, good: np.ndarray, counts: dict[int, int]) -> tuple[float, float]:
    """Slope and shift of the logistic curve that best turns scores into probabilities (Newton's method)."""
    weight = np.where(good == 1, counts[1] / max(1, (good == 1).sum()), counts[0] / max(1, (good == 0).sum()))
    weight = weight / weight.sum()
    # Targets just short of 0 and 1 keep the curve finite where the classes are apart.
    target = np.where(good == 1, 1 - 1 / (2 + (good == 1).sum()), 1 / (2 + (good == 0).sum()))
    centre, spread = scores.mean(), scores.std() or 1.0
    x = np.stack([(scores - centre) / spread, np.ones_like(scores)], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ line)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, x.T @ (weight * (p - target)) + 1e-6 * line), -2, 2)
    return float(line[0] / spread), float(line[1] - line[0] * centre / spread)


VERDICT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, good_probability double")


def verdicts(batch: pa.RecordBatch, model: QualityModel, threshold: float) -> pa.RecordBatch:
    """Counts, rules and probability of each text of a batch."""
    data, ends = utf8(batch["text"])
    words = words_of(data, ends)
    n_words = np.bincount(words.text, minlength=batch.num_rows)
    n_repeat = np.bincount(words.text[repeated_words(words)], minlength=batch.num_rows)
    lines = [[line for line in data[a:b].tobytes().split(b"\n") if line.strip(SPACES)] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    good = model.probability(data, ends)
    counts = (n_words, sums(~WHITE[data] & ((data & 0xC0) != 0x80), ends), sums(SYMBOLS[data], ends),
              np.array([len(x) - len(set(x)) for x in lines]), n_repeat)
    return pa.record_batch(
        [batch["doc_id"], *(pa.array(c, pa.int64()) for c in counts), pa.array(failed), pa.array(~failed & (good >= threshold)), pa.array(good)],
        ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability"])


def judge_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Counts, rules and the classifier's verdict for every whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an earlier
    line), ``n_repeat_words`` (words in three-word windows found more than once
    in the text), ``base_failed`` (under 50 words, or over half of them
    repeated), ``kept`` and ``good_probability``. A missing or empty text has no
    words and fails. Other columns are left out; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts_by_id(docs).mapInArrow(
        lambda batches: (verdicts(batch, shared.value, threshold) for batch in slices(batches, 500_000)), VERDICT)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that pass, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(
        lambda batches: (batch.filter(verdicts(batch, shared.value, threshold)["kept"]) for batch in slices(batches, 500_000)), docs.schema)


def repeated_words(words) -> np.ndarray:
    """Numbers of the words that lie in a three-word window found at least twice in their text."""
    hashed, first = windows(words, 3)
    _, kind, count = np.unique(mix(hashed, words.text[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = first[count[kind] > 1]
    marked = np.zeros(len(words.text), bool)
    for n in range(3):
        marked[again + n] = True
    return np.flatnonzero(marked)
