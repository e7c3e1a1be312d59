"""Exact top-k search by distributed histogram selection.

Queries are taken in blocks of bounded size, and each block scores all
vectors.  No score is stored: every pass computes them anew with one matrix
product per batch.  A pass counts each query's scores in a global histogram,
which narrows down where the k-th highest score lies, until its exact value is
known.  A last pass keeps the scores that reach it and breaks ties by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import fresh_path

BINS = 1024
_SCORES_AT_ONCE = 4_000_000


class Block(NamedTuple):
    """Queries of one dimension, and for each the score range that holds its k-th value."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    width: int


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_size: int = 2048) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product with each query.

    Both tables need ``vec_id`` (bigint, unique) and ``vector`` (array<bigint>);
    other columns are ignored.  Returns ``query_id, rank, vec_id, score``, rank
    from 1, ties to the smaller vec_id.  A query never finds its own id, and
    has fewer rows if there are fewer candidates.  Vectors that are null,
    hold a null or have no id take no part; only vectors of equal length are compared.
    Components must keep every inner product below 2**53.
    """
    spark = vectors.sparkSession
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors, queries = (t.select("vec_id", "vector").where(whole) for t in (vectors, queries))
    found = fresh_path(spark, "top-k")
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(found)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    longest = {r.n: r.norm for r in vectors.groupBy(F.size("vector").alias("n")).agg(F.max(norm).alias("norm")).collect()}
    sizes = queries.groupBy(F.size("vector").alias("n")).count().collect()
    for size, count in sizes:
        blocks = -(-count // block_size)
        own = fresh_path(spark, "query-blocks")
        (queries.where(F.size("vector") == size).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
         .repartition("block").write.partitionBy("block").parquet(own))
        for number in range(blocks):
            rows = spark.read.parquet(own).where(F.col("block") == number).collect()  # one bounded block, in its own folder
            if rows and size in longest:
                _search(vectors.where(F.size("vector") == size), rows, longest[size], k).write.mode("append").parquet(found)
    return spark.read.schema(schema).parquet(found)


def _search(vectors: DataFrame, rows: list, longest: float, k: int) -> DataFrame:
    context = vectors.sparkSession.sparkContext
    matrix = np.array([r.vector for r in rows], np.float64).reshape(len(rows), -1)
    bound = int(np.ceil(np.sqrt((matrix ** 2).sum(axis=1)).max(initial=0) * longest)) + 1  # |a.b| <= |a||b|
    width = -(-(2 * bound + 1) // BINS)
    block = Block(np.array([r.vec_id for r in rows]), matrix, np.full(len(rows), -bound), width)
    while True:
        shared = context.broadcast(block)
        counts = vectors.mapInArrow(_scoring(shared, k, _histogram), "query bigint, bin bigint, n bigint")
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.col("bin").desc()))
        holds = (counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("above", above)
                 .where(F.col("above") >= k).groupBy("query").agg(F.max("bin").alias("bin")).collect())
        low = np.full(len(rows), -bound)  # of queries with fewer than k candidates
        for query, place in holds:
            low[query] = block.low[query] + place * block.width
        if block.width == 1:
            break
        block = block._replace(low=low, width=-(-block.width // BINS))
    shared = context.broadcast(block._replace(low=low))
    best = vectors.mapInArrow(_scoring(shared, k, _highest), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _scoring(shared, k: int, gather: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from gather(_scores(batches, shared.value), shared.value, k)
    return run


def _scores(batches: Iterator[pa.RecordBatch], block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids and a matrix of scores (queries by vectors); a mask hides each query's own id."""
    step = max(1, _SCORES_AT_ONCE // len(block.ids))
    for batch in batches:
        ids = batch.column("vec_id").to_numpy()
        values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)
        for lo in range(0, len(ids), step):
            own = ids[lo:lo + step]
            yield own, (block.vectors @ values[lo:lo + step].T).astype(np.int64), block.ids[:, None] != own[None, :]


def _histogram(scores: Iterator, block: Block, k: int) -> Iterator[pa.RecordBatch]:
    """Counts of scores by bin; those above the range count in its last bin.

    Bins below a task's own k-th score can't hold the k-th score of all, so
    they aren't sent.
    """
    counts = np.zeros((len(block.ids), BINS + 1), np.int64)
    for _, score, other in scores:
        place = np.minimum((score - block.low[:, None]) // block.width, BINS)
        place += np.arange(len(block.ids))[:, None] * (BINS + 1)
        kept = place[other & (score >= block.low[:, None])]
        counts += np.bincount(kept, minlength=counts.size).reshape(counts.shape)
    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
    query, place = np.nonzero((counts > 0) & (above < k))
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(counts[query, place])], ["query", "bin", "n"])


def _highest(scores: Iterator, block: Block, k: int) -> Iterator[pa.RecordBatch]:
    """Scores that reach their query's k-th value, at most k for each query and task."""
    found = [np.zeros((3, 0), np.int64)]
    for ids, score, other in scores:
        query, column = np.nonzero(other & (score >= block.low[:, None]))
        found.append(_first(np.stack([query, ids[column], score[query, column]]), k))
    query, ids, score = _first(np.concatenate(found, axis=1), k)
    yield pa.RecordBatch.from_arrays([pa.array(block.ids[query]), pa.array(ids), pa.array(score)], ["query_id", "vec_id", "score"])


def _first(rows: np.ndarray, k: int) -> np.ndarray:
    """The first k rows of each query, by score and then id."""
    query, ids, score = rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    begins = np.searchsorted(query, query)
    return rows[:, np.arange(len(query)) - begins < k]
