"""Approximate nearest neighbours with a permutation index.

A bounded sample of vectors serves as pivots. Each vector is represented by
its nearest pivots in order of distance. Near vectors see the pivots in a
similar order, so the footrule distance between two such orders (how far the
pivots' ranks are apart in all) ranks candidates without touching the vectors.

The index is split into blocks of rows. In a block every pivot has an
inverted file of the vectors that list it, with their ranks. A query adds up
rank differences over the files of its own pivots, and the block's best
candidates are ranked again by their true distance. The nearest of all blocks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize

#: Vectors and queries that are compared in one task.
BLOCK_ROWS = 8192
QUERY_ROWS = 2048


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without null, zero, incomplete and non-finite vectors, and of the commonest length only."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """For each vector the numbers of its ``depth`` nearest pivots, nearest first."""
    gaps = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(gaps, axis=1, kind="stable")[:, :depth].astype(np.int16)


def _indexed(pivots: np.ndarray, depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = nearest_pivots(_matrix(batch.column("vector")), pivots, depth)
                lists = pa.array(list(order), pa.list_(pa.int16()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "pivots"])

    return run


def _searched(n_pivots: int, k: int, rerank: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if rows.num_rows and queries.num_rows:
            ids, vectors, orders = rows["vec_id"].to_numpy(), _matrix(rows["vector"]), _matrix(rows["pivots"])
            depth = orders.shape[1]
            posts = np.argsort(orders.ravel(), kind="stable")
            bounds = np.searchsorted(orders.ravel()[posts], np.arange(n_pivots + 1))
            members, ranks = posts // depth, posts % depth
            missing = depth - np.arange(depth)
            for query, vector, order in zip(
                queries["vec_id"].to_numpy(), _matrix(queries["vector"]), _matrix(queries["pivots"]), strict=True
            ):
                footrule = np.full(len(ids), missing.sum())
                for rank, pivot in enumerate(order):
                    file = slice(bounds[pivot], bounds[pivot + 1])
                    footrule[members[file]] += np.abs(ranks[file] - rank) - missing[rank]
                footrule[ids == query] = np.iinfo(np.int64).max
                worst = np.partition(footrule, rerank - 1)[rerank - 1] if rerank < len(ids) else np.iinfo(np.int64).max - 1
                likely = np.flatnonzero((footrule <= worst) & (ids != query))
                gaps = np.sqrt(((vectors[likely] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[likely], gaps))[:k]
                out["query_id"].append(np.full(len(best), query))
                out["vec_id"].append(ids[likely][best])
                out["score"].append(gaps[best])
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], kinds[c]) for c, v in out.items()})

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, n_pivots: int = 512, depth: int = 160, rerank: int = 1024
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, by Euclidean distance.

    Both inputs have ``vec_id`` and ``embedding``. A query never finds its own vec_id; ties go to
    the smaller vec_id. Pivots are the ``n_pivots`` vectors with the smallest hash of their id; every
    vector is indexed. In each block of about ``BLOCK_ROWS`` rows the ``rerank`` best by footrule distance,
    and all that tie with the last of them, are measured exactly.

    Vectors that are null, zero, of a length other than the commonest or
    with null or non-finite components take no part, as rows or as queries.
    """
    rows = materialize(valid_vectors(vectors))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).toArrow()
    if not sample.num_rows:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score").limit(0)
    pivots = _matrix(sample["vector"])
    depth = min(depth, len(pivots))
    index = materialize(rows.mapInArrow(_indexed(pivots, depth), "vec_id bigint, vector array<double>, pivots array<smallint>"))
    asked = index.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").dropDuplicates(["vec_id"])
    asked = materialize(asked.toDF(*asked.columns))
    n_blocks = -(-index.count() // BLOCK_ROWS)
    n_asked = max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(other, every)

    found = (
        dealt(index, "block", n_blocks, "ask", n_asked)
        .groupBy("block", "ask")
        .cogroup(dealt(asked, "ask", n_asked, "block", n_blocks).groupBy("block", "ask"))
        .applyInArrow(_searched(len(pivots), k, rerank), "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
