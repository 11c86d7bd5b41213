"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass scatters the documents by seeded hashes over buckets that fit in
memory.  The second brings each bucket into random order (Fisher-Yates) and writes
it.  A shard is its buckets in a row, so its order is random as a whole, though no
task ever holds more than one bucket.

Which shard a document belongs to depends on its key and the number of shards alone:
each shard draws a number for the key and the highest wins.  One more shard therefore
takes documents from all others, and none moves between those.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.session import shared_dir
from shoplake.sources.tables import read_table

SHARDS = 16
SEED = 20
#: A bucket holds about so many bytes of text, and at most about so many rows.
BUCKET_BYTES = 32 << 20
BUCKET_ROWS = 200_000
#: A task shuffles at most about so many buckets, one after the other.
TASK_BUCKETS = 8
#: The first slots of up to so many buckets are broadcast (about 50 MB); more are joined by a shuffle.
BROADCAST_BUCKETS = 1 << 20


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard of a key, from 0; rows without a key share one."""
    draws = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def text_bytes(text: Column) -> Column:
    """Size of a text in UTF-8, 0 if it is null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def numbered_copies(docs: DataFrame, most: int = BUCKET_ROWS) -> DataFrame:
    """``docs`` (``place``, ``document``) with ``copy``, which tells rows apart that occur over ``most`` times.

    Equal rows have the same ``place``, a hash, so hashes alone can't part them.  Such
    rows are counted before the shuffle and written out again.  There are fewer of
    these places than buckets.
    """
    often = docs.groupBy("place").count().where(F.col("count") > most).select("place").checkpoint()
    if often.isEmpty():
        return docs.withColumn("copy", F.lit(0).cast("long"))
    others = docs.join(often, "place", "left_anti").withColumn("copy", F.lit(0).cast("long"))
    counted = docs.join(often, "place").groupBy("place", "document").count()
    return others.unionByName(counted.select("place", "document", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy")))


def write_shards(
    docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
    shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES, bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Write ``docs`` in random order to ``folder``, a folder for each shard, and return what was written.

    Columns: ``document``, the whole row; ``shard``; ``slot``, its place in the shard,
    without gaps from 0.  The same rows and seed give the same shards and slots.  Nulls,
    repeated rows and any columns are kept as they are.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    whole = [F.col(f"`{name}`") for name in docs.columns]
    rows = docs.select(F.xxhash64(*whole, F.lit(seed)).alias("place"), F.struct(*whole).alias("document"))
    rows = numbered_copies(rows, bucket_rows)
    shard = shard_of(F.col(f"document.{key}"), shards, seed)
    size = text_bytes(F.col(f"document.{text}"))
    held = {r["shard"]: (r["bytes"], r["rows"]) for r in rows.groupBy(shard.alias("shard")).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).collect()}
    needed = [max(1, -(-b // bucket_bytes), -(-2 * n // bucket_rows)) for b, n in (held.get(s, (0, 0)) for s in range(shards))]
    buckets = F.array(*map(F.lit, needed))
    rows = rows.withColumn("shard", shard)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("place", "copy"), F.get(buckets, F.col("shard"))).cast("long"))
    tasks = sum(needed) // TASK_BUCKETS
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(tasks, "shard", "bucket")

    def fisher_yates(group: pa.Table) -> pa.Table:
        group = group.sort_by([("place", "ascending"), ("copy", "ascending")])
        draw = np.random.default_rng([seed, group["shard"][0].as_py(), group["bucket"][0].as_py()])
        order = np.arange(group.num_rows)
        draw.shuffle(order)  # numpy shuffles by Fisher-Yates
        group = group.take(pa.array(order))
        return group.select(["document", "bucket", "shard"]).add_column(2, "position", pa.array(np.arange(len(order))))

    written = StructType([rows.schema["document"], StructField("bucket", LongType()), StructField("position", LongType()), rows.schema["shard"]])
    shuffled = rows.groupBy("shard", "bucket").applyInArrow(fisher_yates, written)
    shuffled.sortWithinPartitions("shard", "bucket", "position").write.partitionBy("shard").parquet(folder)
    stored = spark.read.schema(written).parquet(folder)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    if sum(needed) <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    return stored.join(starts, ["shard", "bucket"]).select("document", "shard", (F.col("start") + F.col("position")).alias("slot"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document went: its shard and slot, with its size and checksum, and its shard if there were one more."""
    shards = write_shards(read_table(spark, source_dir, "documents"), f"{shared_dir(spark)}/shards-{uuid4().hex}")
    text = F.col("document.text")
    return shards.select(
        "document.doc_id",
        (text_bytes(text) + 1).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("document.doc_id"), SHARDS + 1).alias("grown_shard"),
    )
