"""Exact top-k search by inner product, with distributed histogram selection.

Every query is scored against every row, in blocks of vectors.  No block keeps
its scores: each round only counts them in a histogram per query, whose sum over
all blocks tells which bin holds the query's k-th best score.  The next round
splits that bin, until a bin is one score wide.  A last pass returns the scores
that reach it.  Vectors are integers, so scores are exact and ties real; they go
to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import shared_dir
from shoplake.sources.tables import read_table

BINS = 512
QUERY_BLOCK = 1024
ROW_BLOCK = 2048
#: Up to this bound, sums of whole numbers are exact in floating point.
EXACT_FLOAT = 2**53


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component isn't a finite number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(table: pa.Table, kind: type) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(kind).reshape(table.num_rows, -1)


def _scores(queries: pa.Table, rows: pa.Table, bound: int) -> np.ndarray:
    """Score of every query with every row; below ``-bound``, and so never counted, with itself."""
    kind = np.float64 if bound < EXACT_FLOAT else np.int64
    scores = _matrix(queries, kind) @ _matrix(rows, kind).T
    scores[queries["id"].to_numpy()[:, None] == rows["id"].to_numpy()[None, :]] = -bound - 1
    return scores


def _in_blocks(queries: DataFrame, vectors: DataFrame, query_blocks: int, row_blocks: int):
    """Every block of queries beside every block of rows with as many components."""
    block = ("size", "query_block", "row_block")
    left = queries.withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    right = vectors.toDF(*vectors.columns).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    return left.groupBy(*block).cogroup(right.groupBy(*block))


def _refine(queries: DataFrame, vectors: DataFrame, blocks: tuple[int, int], bound: int, step: int) -> DataFrame:
    """Narrow each query's range ``low`` to ``low + width`` to the bin of ``step`` scores that holds its last hit."""

    def histogram(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({k: pa.array([], pa.int64()) for k in ("id", "bin", "n")})
        low, width, wanted = (left[c].to_numpy()[:, None] for c in ("low", "width", "wanted"))
        above = _scores(left, right, bound) - low
        inside = (above >= 0) & (above < width)
        cell = (above // step).astype(np.int64) + np.arange(left.num_rows)[:, None] * BINS
        counts = np.bincount(cell[inside], minlength=left.num_rows * BINS).reshape(-1, BINS)
        better = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, cell = np.nonzero((counts > 0) & (better < wanted))  # lower bins can't hold the last hit
        return pa.table({"id": left["id"].to_numpy()[query], "bin": cell, "n": counts[query, cell]})

    counted = (
        _in_blocks(queries, vectors, *blocks)
        .applyInArrow(histogram, "id long, bin long, n long")
        .groupBy("id", "bin")
        .agg(F.sum("n").alias("n"))
    )
    downwards = Window.partitionBy("id").orderBy(F.col("bin").desc())
    running = counted.withColumn("reached", F.sum("n").over(downwards))
    here = (F.col("reached") >= F.col("wanted")) & (F.col("reached") - F.col("n") < F.col("wanted"))
    narrowed = {
        "low": F.col("low") + F.col("bin") * step,
        "width": F.lit(step).cast("long"),
        "wanted": F.col("wanted") - (F.col("reached") - F.col("n")),
    }
    return queries.join(running, "id").where(here).withColumns(narrowed).select(*queries.columns).checkpoint()


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Each query's ``k`` best rows: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers.  Rows with
    a null in either take no part, rows that repeat an id count once, and only
    vectors with as many components are compared.  A query with fewer than ``k``
    other rows gets them all.
    """
    shared_dir(vectors.sparkSession)
    vectors = (
        vectors.where("id is not null and vector is not null")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("size", F.size("vector"))
        .checkpoint()
    )
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    rows, asked, bound = vectors.agg(
        F.count("*"), F.count_if(is_query), F.coalesce(F.max(norm), F.lit(0))
    ).first()
    blocks = (max(1, -(-asked // QUERY_BLOCK)), max(1, -(-rows // ROW_BLOCK)))
    vectors = vectors.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(blocks[1])).cast("int"))
    others = vectors.groupBy("size").agg((F.count("*") - 1).alias("others"))
    queries = (
        vectors.where(is_query)
        .join(others, "size")
        .select(
            "id",
            "vector",
            "size",
            F.pmod(F.xxhash64("id"), F.lit(blocks[0])).cast("int").alias("query_block"),
            F.lit(-bound).cast("long").alias("low"),
            F.lit(2 * bound + 1).cast("long").alias("width"),
            F.least("others", F.lit(k)).cast("long").alias("wanted"),
        )
        .where("wanted > 0")
    )
    width = 2 * bound + 1
    while width > 1:
        width = -(-width // BINS)
        queries = _refine(queries, vectors, blocks, bound, width)

    def reaching(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            scores = _scores(left, right, bound)
            low, wanted = (left[c].to_numpy()[:, None] for c in ("low", "wanted"))
            tied = scores == low
            query, row = np.nonzero((scores > low) | (tied & (tied.cumsum(axis=1) <= wanted)))
            ids, values = right["id"].to_numpy()[row], scores[query, row].astype(np.int64)
            found = {"query_id": left["id"].to_numpy()[query], "vec_id": ids, "score": values}
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    hits = _in_blocks(queries, vectors, *blocks).applyInArrow(reaching, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    table = read_table(spark, source_dir, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 64).alias("vector"))
    return top_k(vectors, F.col("id") % 20 == 0)
