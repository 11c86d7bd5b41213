"""Live streams over a whole topic equal the same rules applied to the topic as a table."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from shoplake.feeds import INVENTORY, ORDERS, SESSIONS
from shoplake.functions import cents
from shoplake.sources import read_topic
from shoplake.sources.topics import ENVELOPE_SCHEMA
from shoplake.streaming import live
from shoplake.streaming.ingest import decode_envelopes
from shoplake.operators.cleaning import is_valid
from shoplake.functions import parse_event_time
from tests.conftest import data_dir


def _static_rows(spark, src, feed):
    topic = read_topic(spark, src, feed)
    return decode_envelopes(topic, feed).withColumn("event_time", parse_event_time("timestamp"))


def test_product_windows_stream_equals_batch(spark):
    src = data_dir("sf0.01")
    got = live.stream_product_order_windows(spark, src)
    rows = (
        _static_rows(spark, src, ORDERS)
        .filter(is_valid(ORDERS) & F.col("event_time").isNotNull())
        .dropDuplicates(["order_id", "status", "timestamp"])
    )
    want = rows.groupBy(F.window("event_time", "1 hour").alias("w"), "product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(cents("amount")), F.lit(0)).cast("double").alias("amount_sum"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "product_id", "events", "orders", "amount_sum",
    )
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_streaming_clean_orders_equal_a_rebuild_over_the_topic(spark):
    from shoplake.plans.silver import clean_feed
    from shoplake.streaming.ingest import to_bronze

    src = data_dir("sf0.01")
    got = live.stream_silver_orders(spark, src).drop("processed_timestamp")
    rebuilt = clean_feed(ORDERS, to_bronze(read_topic(spark, src, ORDERS), ORDERS)).drop("processed_timestamp")
    assert got.count() == rebuilt.count() > 0
    assert got.exceptAll(rebuilt).count() == 0


def _envelopes(spark, path, *messages):
    """Append made-up messages (offset, arrival time, payload) to a topic folder, as one file."""
    rows = [(None, bytearray(json.dumps(p), "utf-8"), "t", 0, o, dt.datetime.fromisoformat(at), 0) for o, at, p in messages]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_live_order_session_join_matches_brute_force(spark):
    src = data_dir("sf0.1")
    got = live.stream_order_session_join(spark, src)
    views = _static_rows(spark, src, SESSIONS).filter(is_valid(SESSIONS) & F.col("event_time").isNotNull())
    orders = _static_rows(spark, src, ORDERS).filter(is_valid(ORDERS) & F.col("event_time").isNotNull())
    by_user = defaultdict(list)
    for v in views.select("user_id", "event_time", "session_id").collect():
        by_user[v.user_id].append((v.event_time, v.session_id))
    want = set()
    for o in orders.select("order_id", "user_id", "event_time").collect():
        seen = [v for v in by_user[o.user_id] if dt.timedelta(0) <= o.event_time - v[0] <= dt.timedelta(minutes=30)]
        if seen:
            want.add((*o, *max(seen)))
    rows = got.select("order_id", "user_id", "order_timestamp", "view_timestamp", "session_id").collect()
    assert len(rows) == len(want) > 0 and set(map(tuple, rows)) == want


def test_live_join_finds_a_view_that_arrives_after_its_order(spark, scratch_dir):
    # Made-up messages: the view happened before the order but arrives one run later.
    order = {"order_id": "o", "user_id": "u", "product_id": "p", "amount": 1.0, "status": "placed", "timestamp": "2026-05-01T10:00:00"}
    view = {"session_id": "s", "user_id": "u", "page_viewed": "home", "duration_seconds": 5, "device": "mobile", "timestamp": "2026-05-01T09:50:00"}
    _envelopes(spark, f"{scratch_dir}/orders_topic.parquet", (0, "2026-05-01T10:00:01", order))
    _envelopes(spark, f"{scratch_dir}/sessions_topic.parquet", (0, "2026-05-01T09:00:00", view | {"user_id": "other"}))
    assert live.stream_order_session_join(spark, scratch_dir).count() == 0
    _envelopes(spark, f"{scratch_dir}/sessions_topic.parquet", (1, "2026-05-01T11:00:00", view))
    assert [(r.order_id, r.session_id, r.gap_seconds) for r in live.stream_order_session_join(spark, scratch_dir).collect()] == [("o", "s", 600)]


def test_arrival_monitor_counts_a_lagging_topic_after_a_restart(spark, scratch_dir):
    # Made-up messages: orders arrive days behind the page views.
    for feed in (ORDERS, SESSIONS, INVENTORY):
        _envelopes(spark, f"{scratch_dir}/{feed.topic_table}.parquet", (0, "2026-05-09T10:00:00", {}))
    live.stream_arrival_lag_monitor(spark, scratch_dir)
    _envelopes(spark, f"{scratch_dir}/orders_topic.parquet", (1, "2026-05-01T10:00:00", {}), (2, "2026-05-09T10:30:00", {}))
    got = live.stream_arrival_lag_monitor(spark, scratch_dir)
    assert got.agg(F.sum("messages")).first()[0] == 5


def test_repeated_messages_count_once_whatever_their_amount(spark, scratch_dir):
    # Made-up copies of one message, in two runs.
    order = {"order_id": "o", "user_id": "u", "product_id": "p", "amount": 5.0, "status": "placed", "timestamp": "2026-05-01T10:00:00"}
    topic = f"{scratch_dir}/orders_topic.parquet"
    _envelopes(spark, topic, (0, "2026-05-01T10:00:01", order), (1, "2026-05-01T10:00:02", order | {"order_id": "o2"}))
    live.stream_product_order_windows(spark, scratch_dir)
    _envelopes(spark, topic, (2, "2026-05-01T10:00:03", order | {"amount": 6.0}), (3, "2026-05-01T10:00:04", order | {"status": "shipped"}))
    row = live.stream_product_order_windows(spark, scratch_dir).first()
    assert (row.events, row.orders, row.amount_sum) == (3, 2, 15.0)


def test_device_windows_stream_equals_batch(spark):
    src = data_dir("sf0.01")
    got = live.stream_device_sliding_views(spark, src)
    rows = _static_rows(spark, src, SESSIONS).filter(is_valid(SESSIONS) & F.col("event_time").isNotNull())
    want = (
        rows.dropDuplicates(["session_id", "duration_seconds", "timestamp"])
        .groupBy(F.window("event_time", "10 minutes", "5 minutes").alias("w"), "device")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users"))
        .select("w.start", "w.end", "device", "views", "users")
    )
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_live_windows_resume_without_double_counting(spark):
    src = data_dir("sf0.001")
    first = live.stream_product_order_windows(spark, src).collect()
    again = live.stream_product_order_windows(spark, src).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) and len(first) > 0


def test_a_message_dated_ahead_does_not_make_later_ones_late(spark, scratch_dir):
    # Made-up messages: the first run has an order and a view dated a year ahead, by a wrong clock.
    order = {"order_id": "o", "user_id": "u", "product_id": "p", "amount": 1.0, "status": "placed", "timestamp": "2026-05-01T10:00:00"}
    view = {"session_id": "s", "user_id": "u", "page_viewed": "home", "duration_seconds": 5, "device": "mobile", "timestamp": "2026-05-01T09:50:00"}
    ahead = {"timestamp": "2027-05-01T10:00:00"}
    runs = [(order | ahead | {"order_id": "a"}, view | ahead | {"session_id": "a"}), (order, view), (order | {"order_id": "b"}, view | {"session_id": "b"})]
    for i, (o, v) in enumerate(runs):
        _envelopes(spark, f"{scratch_dir}/orders_topic.parquet", (i, f"2026-05-01T1{i}:00:01", o))
        _envelopes(spark, f"{scratch_dir}/sessions_topic.parquet", (i, f"2026-05-01T1{i}:00:01", v))
        windows = live.stream_product_order_windows(spark, scratch_dir).collect()
        views = live.stream_device_sliding_views(spark, scratch_dir).collect()
        joined = live.stream_order_session_join(spark, scratch_dir).collect()
    assert sum(r.orders for r in windows) == 3 and sum(r.views for r in views) == 6
    assert sorted((r.order_id, r.session_id) for r in joined) == [("a", "a"), ("b", "s"), ("o", "s")]


def test_join_key_has_a_time_slot(spark):
    src = data_dir("sf0.001")
    joined = live.order_views(live.decoded_stream(spark, src, ORDERS), live.decoded_stream(spark, src, SESSIONS))
    plan = joined._jdf.queryExecution().analyzed().toString()
    assert "slot" in plan and joined.isStreaming
