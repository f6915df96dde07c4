"""Exact nearest vectors by inner product, with the threshold algorithm over sorted per-dimension lists.

Each block of vectors keeps one list per dimension, sorted by value. A query
reads its lists from the favourable end, all at the same depth, scores every
vector it meets in full, and stops as soon as no vector further down could
still enter its k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.corpus import written

FIRST_DEPTH = 32
PARTIAL = "query_id long, vec_id long, score long"


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def exact_type(rows: np.ndarray, asked: np.ndarray) -> type:
    """The fastest number type that holds every inner product of these rows exactly."""
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, rows.shape[1])
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


def threshold_top_k(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own_id: int, k: int,
                    least: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors of a block for one query, ties to the smaller id.

    ``lists`` holds, for each dimension, the rows in ascending order of value.
    Scores below ``least`` are left out, and reading stops where only such scores are left.
    """
    size, used = len(vectors), np.flatnonzero(query)
    rising, falling = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    least = -np.inf if least is None else least
    unseen = ids != own_id
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    done, depth = 0, FIRST_DEPTH if len(used) else size
    while done < size:
        depth = min(size, depth)
        met = np.zeros(size, bool) if len(used) else np.ones(size, bool)
        met[lists[rising, size - depth:size - done]] = True
        met[lists[falling, done:depth]] = True
        edge = (query[rising] @ vectors[lists[rising, size - depth], rising] + query[falling] @ vectors[lists[falling, depth - 1], falling])
        new = np.flatnonzero(met & unseen)
        unseen[new] = False
        scores = vectors[new] @ query
        if len(scores) > k:  # only these can be among the k best
            high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            new, scores = new[high], scores[high]
        best_ids, best = np.concatenate([best_ids, ids[new]]), np.concatenate([best, scores])
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
        if edge < least or (len(best) == k and best[-1] > edge):
            break
        done, depth = depth, depth * 4
    return best_ids[best >= least], best[best >= least]


def search_blocks(vectors: DataFrame, queries: DataFrame, blocks: int, k: int) -> DataFrame:
    """The k best vectors of a block for each query sent to it: ``query_id``, ``vec_id`` and ``score``.

    Both tables name the ``block``. A task holds one block, builds its lists
    once, and then takes the queries batch by batch.
    """
    columns = ["block", "vec_id", "vector"]
    rows = (vectors.select(*columns, F.lit(False).alias("asks"), F.lit(None).cast("long").alias("least"))
            .union(queries.select(*columns, F.lit(True), "least")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, rows = [], None
        for batch in batches:
            first = batch.num_rows - pc.sum(batch["asks"]).as_py() if batch.num_rows else 0
            if first:
                stored.append(batch.slice(0, first))
            asking = batch.slice(first)
            if not stored or not asking.num_rows:
                continue
            if rows is None:
                block = pa.Table.from_batches(stored)
                rows, ids = matrix(block["vector"]), block["vec_id"].to_numpy()
                lists = np.ascontiguousarray(np.argsort(rows, axis=0).T, np.int32)
            given = matrix(pa.chunked_array([asking["vector"]]))
            asked = np.zeros((len(given), rows.shape[1]), np.int64)
            shared = min(asked.shape[1], given.shape[1])
            asked[:, :shared] = given[:, :shared]
            kind = exact_type(rows, asked)
            rows, asked = rows.astype(kind, copy=False), asked.astype(kind)
            found = [(np.full(len(best), query_id), best_ids, best) for query_id, least, query in zip(
                        asking["vec_id"].to_pylist(), asking["least"].to_pylist(), asked, strict=True)
                     for best_ids, best in [threshold_top_k(rows, ids, lists, query, query_id, k, least)]]
            yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return rows.repartitionById(blocks, F.col("block")).sortWithinPartitions("asks").mapInArrow(search, PARTIAL)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_values: int = 1 << 22) -> DataFrame:
    """The k highest integer inner products of each query among all vectors but its own.

    Both tables have ``vec_id`` and ``vector`` (whole numbers). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query gets fewer rows if there are fewer other
    vectors. Repeated vectors count as often as they come; of repeated queries
    the one with the smallest vector asks.

    Vectors stay in blocks of about ``block_values`` numbers. Each query first
    searches one block; its k-th score there is the least that the other
    blocks have to beat, so they stop early and return next to nothing.
    """
    spark = vectors.sparkSession
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(1, -(-rows * (width or 0) // block_values), min(spark.sparkContext.defaultParallelism, rows // 1024))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    vectors = vectors.select("vec_id", "vector", home.alias("block"))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("block", home)
    first = written(search_blocks(vectors, queries.withColumn("least", F.lit(None).cast("long")), blocks, k), "top-k")
    least = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = F.explode(F.array_except(F.sequence(F.lit(0), F.lit(blocks - 1)), F.array("block")))
    rest = queries.join(least, "vec_id", "left").select("vec_id", "vector", "least", others.alias("block"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(search_blocks(vectors, rest, blocks, k)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_number_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x).

    Vectors that are missing or hold a missing or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
