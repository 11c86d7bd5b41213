"""Positions in a global order, computed without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import shared_dir


def _in_ranges(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """``df`` sorted over all partitions, checkpointed, with partition ``_part`` and ascending row number ``_row``."""
    shared_dir(df.sparkSession)
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )


def global_position(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_by``.

    ``order_by`` must be a total order (end with a unique column).  Rows are
    range-partitioned and sorted, so no task holds more than its range; each
    partition's offset is the row count of the partitions before it, computed
    from one small count per partition.  The sorted rows are checkpointed to
    the shared checkpoint folder first, so the counts and the rows come from
    the same range boundaries even if a task is retried.
    """
    sorted_rows = _in_ranges(df, order_by)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_row", "_offset")
    )


def position_score(position: Column, n: Column, buckets: int = 5) -> Column:
    """Score 1..buckets by position: ``1 + floor(buckets * (position - 1) / n)``."""
    return (F.floor(F.lit(buckets) * (position - 1) / n) + 1).cast("int")


def group_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, unique: str, percents: dict[str, int], count: str
) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys``, however large a group is.

    A percentile is the first value that at least so many percent of the group don't
    exceed.  Rows are sorted into ranges, so a large group lies in several partitions
    and no task holds all of it.  From each partition's number of rows per group follows
    in which row a percentile lies; only those rows are looked up.  ``value`` has no
    nulls, and ``unique`` tells rows with the same value apart.  The result has the keys,
    the group's number of rows as ``count``, and a column for each name in ``percents``.
    """
    rows = _in_ranges(df.select(*keys, value, unique), [F.col(c) for c in (*keys, value, unique)])
    pieces = rows.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_start"))
    group = Window.partitionBy(*keys)
    pieces = pieces.withColumn("_before", F.sum("_n").over(group.orderBy("_part")) - F.col("_n")).withColumn(count, F.sum("_n").over(group))
    place = F.floor((F.col(count) * F.col("_percent") + 99) / 100).cast("long")  # from 1
    asked = F.explode(F.array(*[F.struct(F.lit(name).alias("_name"), F.lit(p).alias("_percent")) for name, p in percents.items()]))
    wanted = (
        pieces.select("*", asked.alias("_asked"))
        .select("*", "_asked.*")
        .where((place > F.col("_before")) & (place <= F.col("_before") + F.col("_n")))
        .select(*keys, count, "_name", (F.col("_start") + place - F.col("_before") - 1).alias("_row"))
    )
    found = wanted.join(rows.select("_row", value), "_row")
    return found.groupBy(*keys, count).agg(*[F.max(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in percents])
