"""Sharding keeps every row once, fills slots without gaps, and grows by one shard without moving others."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shoplake.llm import sharding


def documents(spark, n=600):
    """Made-up documents, some with clashing column names, nulls and long texts."""
    rows = [(i, None if i % 50 == 0 else f"text {i} " * (2000 if i == 7 else i % 9), i % 3, "x", None) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, slot string, place string")


def test_every_row_is_written_once(spark, scratch_dir):
    docs = documents(spark)
    shards = sharding.write_shards(docs, f"{scratch_dir}/out", shards=5, bucket_bytes=3000)
    rows = shards.collect()
    assert sorted(tuple(r["document"]) for r in rows) == sorted(map(tuple, docs.collect()))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert {s: sorted(x) for s, x in slots.items()} == {s: [*range(len(x))] for s, x in slots.items()}
    assert len(slots) == 5 and spark.read.parquet(f"{scratch_dir}/out").select("bucket").distinct().count() > 3


def test_same_rows_give_the_same_order_and_the_order_is_random(spark, scratch_dir):
    docs = documents(spark)
    one = sharding.write_shards(docs, f"{scratch_dir}/one", shards=2).select("document.doc_id", "shard", "slot").collect()
    two = sharding.write_shards(docs.repartition(7), f"{scratch_dir}/two", shards=2).select("document.doc_id", "shard", "slot").collect()
    assert sorted(one) == sorted(two)
    by_slot = [r["doc_id"] for r in sorted(one, key=lambda r: (r["shard"], r["slot"]))]
    rising = sum(a < b for a, b in zip(by_slot, by_slot[1:])) / len(by_slot)
    assert 0.4 < rising < 0.6


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(5000).select(sharding.shard_of(F.col("id"), 16).alias("a"), sharding.shard_of(F.col("id"), 17).alias("b"))
    rows = ids.collect()
    assert all(r["b"] in (r["a"], 16) for r in rows)
    counts = Counter(r["b"] for r in rows)
    assert min(counts.values()) > 200 and max(counts.values()) < 400


def test_rows_that_repeat_very_often_spread_over_buckets(spark, scratch_dir):
    rows = [(None, None)] * 500 + [(1, "once"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = sharding.write_shards(docs, f"{scratch_dir}/out", shards=2, bucket_rows=50)
    assert shards.groupBy("document").count().count() == 3
    assert shards.count() == 502
    largest = spark.read.parquet(f"{scratch_dir}/out").groupBy("shard", "bucket").count().agg(F.max("count")).first()[0]
    assert largest <= 60


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.write_shards(docs, f"{scratch_dir}/out").collect() == []
