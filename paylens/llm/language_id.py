"""Language identification with averaged embeddings of hashed subwords and a linear softmax.

A text is the mean of the embeddings of its subwords, so its class scores are
the mean of per-subword scores; tasks look those up in one small table. The
same table tells how common each subword is among the learned languages: a text
of mostly rare ones is in none of them, whatever class scores best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.corpus import slices, texts_by_id, utf8
from paylens.llm.features import class_sample, grams, sparse_features

BUCKETS = 1 << 16
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def subwords(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two to four bytes of a word, with the white space around it."""
    return grams(data, ends, (2, 3, 4), within_words=True)


@dataclass
class LanguageModel:
    """Class scores and log frequency by subword bucket, the languages, the softmax scale, and the lowest accepted values."""

    scores: np.ndarray
    frequency: np.ndarray
    languages: list[str]
    scale: float
    accept: float
    familiar: float

    def probabilities(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each language for each text, and which texts are acceptable."""
        hashes, texts = subwords(data, ends)
        bucket, n = (hashes % np.uint64(BUCKETS)).astype(np.int64), len(ends) - 1
        number = np.maximum(np.bincount(texts, minlength=n), 1)
        *mean, common = (np.bincount(texts, column[bucket], n) / number for column in (*self.scores, self.frequency))
        chance = softmax(self.scale * np.stack(mean, axis=1))
        return chance, (chance.max(axis=1) >= self.accept) & (common >= self.familiar)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_language(docs: DataFrame, per_language: int = 600, size: int = 16, epochs: int = 12, reject: float = 0.0005) -> LanguageModel:
    """Fits the embeddings and the softmax by stochastic gradient descent on ``text`` and ``lang``.

    Takes about ``per_language`` documents of each language, picked by a hash of
    ``doc_id``. A fifth of them sets the softmax scale and two limits. The lowest
    accepted probability lies little above that of a text with no known subword
    and leaves out a share of ``reject`` of them at most. The lowest accepted mean
    log frequency of subwords lies below that of all but this share, by half
    their distance to the median. Where no document has a language, the model
    calls every text ``und`` and accepts it.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.col("lang").cast("string").alias("lang"))
    chosen, counts = class_sample(rows, "lang", per_language)
    if not counts:
        return LanguageModel(np.zeros((1, BUCKETS), np.float32), np.zeros(BUCKETS, np.float32), [UNKNOWN], 1.0, 0.0, 0.0)
    sample = sparse_features(chosen, "lang", subwords, BUCKETS)
    languages = sorted(counts)
    sample = sorted(((languages.index(y), b, n / n.sum(), held) for y, b, n, held in sample if len(b)), key=lambda r: (len(r[1]), r[1].tobytes()))
    order = np.random.default_rng(0)
    embedding = order.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    linear = np.zeros((size, len(languages)), np.float32)
    number = np.zeros(BUCKETS)
    for _, bucket, share, held in sample:
        if not held:
            number[bucket] += share
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for row in order.permutation(len(sample)):
            language, bucket, share, held = sample[row]
            if held:
                continue
            mean = share @ embedding[bucket]
            error = softmax(mean @ linear)
            error[language] -= 1
            back = linear @ error
            linear -= rate * np.outer(mean, error)
            embedding[bucket] -= rate * len(bucket) ** 0.5 * np.outer(share, back)
    table = np.where(number[:, None] > 0, embedding @ linear, 0)
    frequency = np.log(number / max(number.sum(), 1) * BUCKETS + 0.01).astype(np.float32)  # 0: as common as in random bytes
    judged = [r for r in sample if r[3]] or sample
    raw, truth = np.array([n @ table[b] for _, b, n, _ in judged]).reshape(-1, len(languages)), np.array([y for y, *_ in judged], int)
    scale = min((2.0 ** (p / 2) for p in range(-6, 13)), key=lambda s: -np.log(softmax(s * raw)[np.arange(len(raw)), truth] + 1e-9).sum())
    best = softmax(scale * raw).max(axis=1) if len(raw) else np.ones(1)
    chance = 1 / len(languages)  # what a text without any known subword gets
    accept = min(chance + 0.15 * (1 - chance), float(np.quantile(best, reject)))
    common = np.array([n @ frequency[b] for _, b, n, _ in judged]) if judged else np.zeros(1)
    low, middle = np.quantile(common, [reject, 0.5])
    return LanguageModel(np.ascontiguousarray(table.T), frequency, languages, scale, accept, float(low - (middle - low) / 2))


def identified(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    """Language, probability and acceptance of each text of a batch."""
    chance, acceptable = model.probabilities(*utf8(batch["text"]))
    written = np.array([bool(LETTER.search(t or "")) for t in batch["text"].to_pylist()])
    score = np.where(written, chance.max(axis=1), 0.0)
    names = [model.languages[n] if w else UNKNOWN for n, w in zip(chance.argmax(axis=1), written, strict=True)]
    return pa.record_batch([batch["doc_id"], pa.array(names), pa.array(score), pa.array(written & acceptable)],
                           ["doc_id", "lang_pred", "score", "accepted"])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every whole text, from the text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` (its probability) and
    ``accepted``. A text that is missing or has no letter gets ``und`` with score
    0 and is not accepted; neither is one whose probability, or how common its
    subwords are, lies below the model's limits. Other columns are left out; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts_by_id(docs).mapInArrow(
        lambda batches: (identified(batch, shared.value) for batch in slices(batches, 500_000)),
        "doc_id long, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is accepted, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(
        lambda batches: (batch.filter(identified(batch, shared.value)["accepted"]) for batch in slices(batches, 500_000)), docs.schema)
