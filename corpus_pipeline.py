"""Prepares a document corpus for training: filters, removes duplicates and packs what is left into sequences.

Each stage takes the documents that the one before kept. All but the last
return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.corpus import read_documents, tokenizer_file, written
from paylens.llm.language_id import keep_identified, train_language
from paylens.llm.near_duplicates import near_duplicates
from paylens.llm.packing import pack_documents
from paylens.llm.quality_filter import keep_good, train_quality
from paylens.llm.repeated_spans import remove_repeats


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return keep_good(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language."""
    return keep_identified(docs, train_language(docs))


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    kept = near_duplicates(docs).where("representative").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts long passages that an earlier document has; no document is dropped."""
    changed = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return remove_repeats(docs, others=True).select([changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("language ID", language),
    ("near-duplicates", near_duplicate),
    ("repeated text", repeated_text),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents table; each result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline/" + name.replace(" ", "-"))
    return docs
