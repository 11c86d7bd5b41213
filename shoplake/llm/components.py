"""Connected components of links between ids, found by star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The links of ``nodes`` (``node``, ``next``), each with the least id among the node and what it links to."""
    least = nodes.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
    return links.join(least.withColumnRenamed("node", "of"), F.col("node") == F.col("of")).drop("of")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least member, for every id in ``links`` (``a``, ``b``).

    Each round links every node's larger neighbours, then its smaller ones, to the
    least id among them, until all components are stars.  Links of an id to itself
    and links with a null count for nothing.
    """
    links = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next"))
        .distinct()
        .checkpoint()
    )
    said = None
    while True:
        both = links.union(links.select("next", "node"))
        larger = _towards_least(both, both).where("next > node").select(F.col("next").alias("node"), F.col("least").alias("next"))
        larger = larger.where("node > next").distinct()
        smaller = _towards_least(larger, larger)
        links = (
            smaller.select(F.explode(F.array("node", "next")).alias("node"), F.col("least").alias("next"))
            .where("node > next")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "next").cast("decimal(20,0)"))).first()
        if now == said:
            break
        said = now
    roots = links.select(F.col("next").alias("node"), F.col("next").alias("component")).distinct()
    return links.select("node", F.col("next").alias("component")).union(roots)
