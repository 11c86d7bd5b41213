"""Erasure, compaction, expiry of versions, routing and resume positions."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shoplake.feeds import FEEDS, ORDERS
from shoplake.plans import  marts, profiles, retention
from shoplake.sources import TableStore, read_bronze, read_topic, tables
from shoplake.streaming import ingest, routing
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql
from tests.test_live_streams import _envelopes


def equal(one, other):
    return one.count() == other.count() and one.exceptAll(other).isEmpty()


def holds(folder: str, text: bytes) -> bool:
    """Whether any Parquet file below ``folder`` has ``text`` in its column statistics or dictionaries."""
    import duckdb

    files = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return any(
        "user_id" in duckdb.sql(f"SELECT * FROM '{f}' LIMIT 0").columns
        and duckdb.sql(f"SELECT count(*) FROM '{f}' WHERE user_id = '{text.decode()}'").fetchall()[0][0]
        for f in files
    )


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_compacted_tables_hold_each_message_once(spark, scratch_dir, fmt):
    source = data_dir("odd")
    report = retention.compact_raw_tables(spark, source, fmt, scratch_dir).collect()
    assert {r.feed for r in report} == set(FEEDS) and all(r.rows_removed == r.rows_before - r.rows_after for r in report)
    assert sum(r.rows_removed for r in report) > 0
    raw = read_bronze(spark, source, ORDERS)
    day = max(r.day for r in report if r.feed == "orders" and r.rows_after)
    spark.conf.set(tables.RAW_DIR_CONF, scratch_dir)
    spark.conf.set(tables.RAW_FORMAT_CONF, fmt)
    try:
        compacted = read_bronze(spark, source, ORDERS)
        assert compacted.dtypes == raw.dtypes and compacted.exceptAll(raw).isEmpty()
        assert compacted.count() == raw.select("kafka_partition", "kafka_offset").distinct().count()
        one_day = tables.read_bronze_day(spark, source, ORDERS, day)
        plan = one_day._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(ingestion_day" in plan
        assert equal(one_day, compacted.where(F.to_date("ingestion_timestamp") == F.lit(day)))
        again = retention.compact_raw_tables(spark, source, fmt, f"{scratch_dir}/again")
        assert again.agg(F.sum("rows_removed")).first()[0] == 0
    finally:
        spark.conf.unset(tables.RAW_DIR_CONF)
        spark.conf.unset(tables.RAW_FORMAT_CONF)


def test_a_table_that_fails_its_check_does_not_become_current(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(3))

    def refuse(written):
        raise RuntimeError(f"{written.count()} rows")

    with pytest.raises(RuntimeError, match="9 rows"):
        store.write("t", spark.range(9), check=refuse)
    assert store.read("t").count() == 3


def test_expired_versions_are_removed_and_others_stay(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    times = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (3, 4, 5, 6)]
    for rows, time in enumerate(times, 1):
        store.write("t", spark.range(rows), created_at=time)
    started = store.read("t")
    removed, left = store.expire("t", times[2])
    assert (len(removed), left) == (1, []) and store.expire("t", times[2]) == ([], [])
    assert [v.created_at for v in store.history("t")] == times[1:]
    assert started.count() == 4
    assert TableStore(spark, scratch_dir).expire("t", dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc))[0] == []


def test_monthly_versions_report(spark):
    source = data_dir("sf0.001")
    report = retention.expire_table_versions(spark, source).collect()
    orders = [r for r in report if r.feed == "orders"]
    assert [r.version for r in orders] == [*range(1, len(orders) + 1)] and len(orders) >= 4
    assert orders[-1].superseded_at is None and not orders[-1].removed
    assert orders[-1].rows == marts.fact_orders(spark, source).count()
    for r in orders[:-1]:
        assert r.removed == (r.superseded_at < dt.datetime(2026, 6, 24))


def test_every_message_is_routed_once_across_restarts(spark, scratch_dir):
    source = data_dir("sf0.01")
    for feed in FEEDS.values():
        read_topic(spark, source, feed).coalesce(1).write.parquet(f"{scratch_dir}/{feed.topic_table}.parquet")
    first = routing.route_topic_messages(spark, scratch_dir).count()
    # Made-up messages that arrive after the stop: one usable, one not.
    good = {"order_id": "é1", "user_id": "u", "product_id": "p", "amount": 1.0, "status": "placed", "timestamp": "x"}
    _envelopes(spark, f"{scratch_dir}/orders_topic.parquet", (10**9, "2026-07-01T10:00:00", good), (10**9 + 1, "2026-07-01T10:00:00", good | {"amount": 0}))
    rows = routing.route_topic_messages(spark, scratch_dir)
    assert rows.count() == first + 2 == rows.select("topic", "partition", "offset").distinct().count()
    new = sorted(map(tuple, rows.where(F.col("offset") >= 10**9).select("target", F.decode("key", "UTF-8"), "reason").collect()), key=str)
    assert new == [("t.clean", "é1", None), ("t.rejected", None, "amount_not_positive")]
    unusable = ingest.bad_payload_quarantine(spark, source)
    told = rows.join(unusable.withColumnRenamed("reason", "why"), ["topic", "partition", "offset"])
    assert told.count() == unusable.count() > 0 and told.where("reason != why or target not like '%.rejected'").isEmpty()
    kafka = routing.to_kafka(rows)
    assert kafka.columns == ["topic", "key", "value", "headers"] and kafka.where("headers is null").count() == rows.where("reason is null").count()


def test_new_partitions_resume_at_their_earliest_message(spark):
    raw = read_bronze(spark, data_dir("sf0.001"), ORDERS).where("kafka_partition < 3")
    offsets = json.loads(ingest.kafka_starting_offsets(raw, "orders", range(6)))["orders"]
    assert offsets["4"] == ingest.EARLIEST and offsets["1"] > 0 and len(offsets) == 6
    topic = read_topic(spark, data_dir("sf0.001"), ORDERS)
    positions = {r.partition: r for r in ingest.topic_positions(raw, topic).collect()}
    for partition, r in positions.items():
        held = [x.offset for x in topic.where(F.col("partition") == partition).collect()]
        assert r.first_offset == min(held) and r.pending == sum(o >= r.start_offset for o in held)
        assert r.start_offset == (r.first_offset if partition >= 3 else max(r.first_offset, offsets[str(partition)]))


def test_resume_positions_equal_sql(spark):
    for folder in ("sf0.01", "odd"):
        assert_matches_sql(ingest.topic_resume_positions(spark, data_dir(folder)), ingest.TOPIC_RESUME_POSITIONS_SQL, data_dir(folder))


def test_an_empty_table_has_a_profile(spark):
    raw = read_bronze(spark, data_dir("sf0.001"), ORDERS).limit(0)
    rows = profiles.profile_columns(raw).collect()
    assert len(rows) == 9 and {(r["rows"], r.nulls, r.distinct_values, r.top_count) for r in rows} == {(0, 0, 0, 0)}
    assert {r["column"] for r in rows if r.empty_values == 0} == {"order_id", "user_id", "product_id", "status", "timestamp"}
