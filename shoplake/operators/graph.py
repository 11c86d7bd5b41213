"""Weighted PageRank by power iteration on DataFrames.

Pages get numeric ids first, so that the steps shuffle numbers, not page text.  A
step joins the transition list with the current ranks and sums what flows into each
page.  Pages without outgoing moves spread their rank evenly, which only scales all
ranks; dividing by their sum at the end has the same effect.  Several steps run as
one job, whose result is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import shared_dir


def pagerank(
    edges: DataFrame,
    src: str,
    dst: str,
    weight: str,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_iterations: int = 1000,
    steps_per_job: int = 5,
) -> DataFrame:
    """Stationary ranks ``(page, rank)`` of the weighted graph; ranks sum to 1.

    Stops when ``steps_per_job`` steps change the ranks by less than ``tolerance``
    of their sum.  Raises an error if that takes more than ``max_iterations`` steps.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    pages = e.select(F.explode(F.array("src", "dst")).alias("page")).distinct()
    nodes = pages.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(None).cast("double").alias("rank"))
    out_weight = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = (
        e.join(out_weight, "src")
        .join(nodes.select(F.col("page").alias("src"), F.col("id").alias("from")), "src")
        .join(nodes.select(F.col("page").alias("dst"), F.col("id").alias("to")), "dst")
        .select("from", "to", (F.col("w") / F.col("out_w") * damping).alias("share"))
        .checkpoint()
    )
    start = nodes.select("id", F.lit((1.0 - damping) / n).alias("rank"))
    ranks = start
    for _ in range(0, max_iterations, steps_per_job):
        stepped = ranks
        for _ in range(steps_per_job):
            flows = transitions.join(stepped, F.col("from") == F.col("id")).select(
                F.col("to").alias("id"), (F.col("share") * F.col("rank")).alias("rank")
            )
            stepped = start.unionByName(flows).groupBy("id").agg(F.sum("rank").alias("rank"))
        stepped = stepped.checkpoint()
        change, total = (
            stepped.join(ranks.withColumnRenamed("rank", "old"), "id")
            .agg(F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum("rank"))
            .first()
        )
        ranks = stepped
        if change < tolerance * total:
            return nodes.join(ranks, "id").select("page", (F.col("rank") / total).alias("rank"))
    raise RuntimeError(f"ranks still change after {max_iterations} steps")
