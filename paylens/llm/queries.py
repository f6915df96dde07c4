"""Corpus jobs over a folder of source tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.byte_pairs import decode_ids, encode_texts
from paylens.llm.corpus import read_documents, tokenizer_file
from paylens.llm.exact_top_k import exact_top_k, whole_number_vectors
from paylens.llm.language_id import identify_language, train_language
from paylens.llm.near_duplicates import near_duplicates
from paylens.llm.packing import pack_documents
from paylens.llm.page_text import extract_pages
from paylens.llm.quality_filter import judge_quality, train_quality
from paylens.llm.repeated_spans import remove_repeats
from paylens.llm.token_alignment import align_tokens, with_link_counts
from paylens.llm.token_counts import count_tokens
from paylens.llm.token_files import read_token_files, with_checksum, write_token_files
from paylens.llm.web_archives import read_records, write_archives
from paylens.session import run_folder


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier documents."""
    return remove_repeats(read_documents(spark, source_dir)).drop("kept")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and the verdict on each document."""
    docs = read_documents(spark, source_dir)
    return judge_quality(docs, train_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them and marked where held out."""
    docs = read_documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_language(docs, train_language(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(read_documents(spark, source_dir))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place in training sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector among all others."""
    vectors = whole_number_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The token count of each document, and whether it is over 4096."""
    return count_tokens(read_documents(spark, source_dir), tokenizer_file("piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(read_documents(spark, source_dir), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes each document's token ids to ORC files and reads back where they stand, with a checksum."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"), folder, end_id=2, fold=True)
    return with_checksum(read_token_files(spark, folder))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common its links are."""
    aligned = align_tokens(read_documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).drop("row")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all web pages to WARC archives and reads back what each record holds."""
    folder = run_folder(spark, "web-archives")
    index = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    return read_records(index, folder, html=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
