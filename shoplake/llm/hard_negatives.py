"""Mine hard negatives: rows of another label that score nearly as well as a positive.

Anchors are scored against all rows in tiles, by inner products of whole numbers.  A
tile is a matrix product by Strassen's recursion: seven products of half the size
instead of eight, with zero padding where a side is odd.  All sums are exact; even
where an intermediate sum wraps around 64 bits, the final score is right.

Each block of rows keeps small heaps of its best hits: one per anchor for positives,
and, once these are known, one per anchor and positive for the negatives in that
positive's window of scores.  Heaps of different blocks merge into the final ones.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import shared_dir

ANCHOR_BLOCK = 1024
ROW_BLOCK = 8192
#: Rows are scored in tiles of so many.
TILE = 1024
#: Below this side length, products are plain.
PLAIN = 32
#: Scores stay below this bound, so that a hundred times a score, or a score with a place in its tile, fits in 64 bits.
MOST = 2**52


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices by Strassen's recursion."""
    n, k, m = a.shape[0], a.shape[1], b.shape[1]
    if min(n, k, m) <= PLAIN:
        return a @ b
    a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(table.num_rows, len(flat) // max(1, table.num_rows))


def _keep_best(heaps: list[list[tuple[int, int]]], scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Push the ``k`` best allowed scores of each row of ``scores`` on its heap, which keeps ``k``.

    Ties go to the smaller of ``ids``, which ascend.
    """
    columns = scores.shape[1]
    keyed = np.where(allowed, scores * columns + np.arange(columns)[::-1], np.iinfo(np.int64).min)
    if columns > k:
        keyed = np.partition(keyed, columns - k, axis=1)[:, columns - k :]
    worst = np.array([heap[0][0] if len(heap) == k else -MOST for heap in heaps])[:, None]
    for row, column in zip(*np.nonzero(keyed >= worst * columns)):
        score, place = divmod(int(keyed[row, column]), columns)
        entry = score, -int(ids[columns - 1 - place])
        (heappush if len(heaps[row]) < k else heappushpop)(heaps[row], entry)


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int]):
    """Every block of anchors beside every block of rows with as many components."""
    keys = ("size", "anchor_block", "row_block")
    left = anchors.withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(blocks[1] - 1))))
    right = rows.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(blocks[0] - 1))))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _tiles(anchors: pa.Table, rows: pa.Table):
    """Scores of all anchors with one tile of rows after the other, and the rows' ids and labels."""
    if not anchors.num_rows:
        return
    rows = rows.sort_by("id")
    left = _matrix(anchors)
    for start in range(0, rows.num_rows, TILE):
        tile = rows.slice(start, TILE)
        yield product(left, _matrix(tile).T), tile["id"].to_numpy(), tile["label"].to_numpy()


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, list(zip(*found)) or [()] * len(names))})


def _best(hits: DataFrame, keys: list[str], other: str, k: int) -> DataFrame:
    """Merge the heaps of all blocks: the ``k`` best hits per key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), other)
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best rows of other labels.

    ``vectors`` has ``id``, ``label`` and ``vector``, an array of whole numbers.  A
    negative scores at least ``least_percent`` of the positive's score and at most as
    much.  Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.  Ties go to the smaller id.

    Rows with a null take no part; a repeated id counts once, with the least of its
    labels; only vectors with as many components are compared.  Raises ``ValueError``
    if scores could reach 2^52.
    """
    shared_dir(vectors.sparkSession)
    rows = (
        vectors.where("id is not null and label is not null and vector is not null")
        .groupBy(F.col("id").cast("long").alias("id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
        .select("id", "row.*", F.size("row.vector").alias("size"))
        .checkpoint()
    )
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, asked, largest = rows.agg(F.count("*"), F.count_if(is_anchor), F.coalesce(F.max(norm), F.lit(0.0))).first()
    if largest >= MOST:
        raise ValueError(f"inner products may reach {largest:.3g}, more than 2^52; scale the vectors down")
    blocks = max(1, -(-asked // ANCHOR_BLOCK)), max(1, -(-count // ROW_BLOCK))
    anchors = rows.where(is_anchor).withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(blocks[0])).cast("int"))
    rows = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(blocks[1])).cast("int"))

    def near(left: pa.Table, right: pa.Table) -> pa.Table:
        heaps: list = [[] for _ in range(left.num_rows)]
        own, label = (left[c].to_numpy()[:, None] for c in ("id", "label"))
        for scores, ids, labels in _tiles(left, right):
            _keep_best(heaps, scores, (labels == label) & (ids != own), ids, positives)
        found = [(anchor, -other, score) for anchor, heap in zip(left["id"].to_pylist(), heaps) for score, other in heap]
        return _table(found, ["anchor_id", "positive_id", "score"])

    hits = _in_blocks(anchors, rows, blocks).applyInArrow(near, "anchor_id long, positive_id long, score long")
    best = _best(hits, ["anchor_id"], "positive_id", positives)
    known = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("positives"))
    known = anchors.join(known, F.col("id") == F.col("anchor_id")).select(*anchors.columns, "positives").checkpoint()

    def in_window(left: pa.Table, right: pa.Table) -> pa.Table:
        label, theirs = left["label"].to_numpy()[:, None], left["positives"].to_pylist()
        found, windows = [], []
        for i in range(positives):
            has = [len(p) > i for p in theirs]
            high = np.array([p[i]["score"] if h else -MOST for p, h in zip(theirs, has)])[:, None]
            windows.append((i, high, [[] for _ in theirs]))
        for scores, ids, labels in _tiles(left, right):
            other = labels != label
            for _, high, heaps in windows:
                _keep_best(heaps, scores, other & (100 * scores >= least_percent * high) & (scores <= high), ids, negatives)
        for i, _, heaps in windows:
            for anchor, p, heap in zip(left["id"].to_pylist(), theirs, heaps):
                found += [(anchor, p[i]["positive_id"], p[i]["score"], -other, score) for score, other in heap]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "score"])

    hits = _in_blocks(known, rows, blocks).applyInArrow(
        in_window, "anchor_id long, positive_id long, positive_score long, negative_id long, score long"
    )
    return _best(hits, ["anchor_id", "positive_id"], "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )
