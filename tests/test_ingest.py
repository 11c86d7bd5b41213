"""Raw ingest: batch and stream decoding agree, restarts neither lose nor repeat messages."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shoplake.feeds import FEEDS, ORDERS
from shoplake.plans.quality import offset_gaps
from shoplake.sources import read_bronze, read_topic
from shoplake.sources.topics import double_text, to_messages
from shoplake.streaming import ingest
from tests.conftest import data_dir


def test_batch_decode_matches_raw_table_for_shared_messages(spark):
    # Messages present both on a topic and in its raw table must decode to the raw values.
    src = data_dir("sf0.01")
    for feed in FEEDS.values():
        decoded = ingest.decode_envelopes(read_topic(spark, src, feed), feed)
        raw = read_bronze(spark, src, feed).drop("ingestion_timestamp").dropDuplicates(
            ["kafka_partition", "kafka_offset"]
        )
        shared = decoded.join(raw.select("kafka_partition", "kafka_offset"), ["kafka_partition", "kafka_offset"])
        assert shared.count() > 0
        assert shared.exceptAll(raw.join(shared.select("kafka_partition", "kafka_offset"),
                                         ["kafka_partition", "kafka_offset"]).select(*shared.columns)).count() == 0


def test_stream_ingest_restart_appends_nothing_new(spark, scratch_dir):
    src = data_dir("sf0.001")
    table, checkpoint = f"{scratch_dir}/orders_bronze", f"{scratch_dir}/ck"
    for _ in range(2):
        q = ingest.start_bronze_ingest(ingest.topic_stream(spark, src, ORDERS), ORDERS, table, checkpoint)
        q.awaitTermination()
    out = spark.read.parquet(table)
    topic = read_topic(spark, src, ORDERS)
    assert out.count() == topic.count()
    assert out.select("kafka_partition", "kafka_offset").distinct().count() == out.count()
    batch = ingest.decode_envelopes(topic, ORDERS)
    assert out.drop("ingestion_timestamp").exceptAll(batch).count() == 0


def test_resume_appends_only_unseen_and_rerun_appends_nothing(spark, scratch_dir):
    src = data_dir("sf0.01")
    first = ingest.resume_ingest(spark, src, ORDERS, scratch_dir)
    raw = read_bronze(spark, src, ORDERS)
    topic = read_topic(spark, src, ORDERS)
    expected = ingest.unseen_messages(raw, topic).count()
    assert first.count() == expected > 0
    held = raw.select("kafka_partition", "kafka_offset")
    assert first.join(held, ["kafka_partition", "kafka_offset"]).count() == 0
    assert ingest.resume_ingest(spark, src, ORDERS, scratch_dir).count() == 0


def test_published_messages_decode_back_to_the_input(spark):
    # Made-up rows, including NaN, nulls, quotes and a long text, to exercise the JSON encoding.
    rows = [
        ("o1", "u1", "p1", 10.5, "placed", "2026-05-01T10:00:00.123456"),
        ("o2", None, "p\"2", float("nan"), "cancelled", None),
        ("o3", "u3", "x" * 3000, 950000000.0, "placed", "2026-05-01 10:00:00"),
        (None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ORDERS.payload_schema)
    messages = to_messages(df, ORDERS.payload_columns)
    envelopes = messages.select("value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    back = ingest.decode_envelopes(envelopes, ORDERS).select(*ORDERS.payload_columns).collect()

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back), key=repr) == sorted(map(key, rows), key=repr)
    assert any(b'"amount":NaN' in r["value"] for r in messages.collect())
    assert all(b'"user_id":null' in r["value"] for r in messages.collect() if r["value"].find(b'"o2"') >= 0)


def test_quarantine_reasons(spark):
    # Made-up payloads: a tombstone, broken bytes, non-objects and an object without known fields.
    envelopes = spark.createDataFrame(
        [
            (None, 0, 1),
            (bytearray(b"\xff\xfe{}"), 0, 2),
            (bytearray(b"[]"), 0, 3),
            (bytearray(b"{bad"), 0, 4),
            (bytearray(b'{"Order_Id": "x"}'), 0, 5),
            (bytearray(b'{"order_id": null}'), 0, 6),
        ],
        "value binary, partition int, offset long",
    ).withColumn("topic", F.lit("orders")).withColumn("timestamp", F.current_timestamp())
    got = {r["offset"]: r["reason"] for r in ingest.quarantine(envelopes, ORDERS).collect()}
    assert got == {1: "null_value", 2: "not_utf8", 3: "not_json_object", 4: "not_json_object", 5: "no_known_field"}


def test_decoder_is_strict_about_json_types(spark):
    # Made-up payloads, one for each way in which a message can be odd.
    good = ("x", None, None, None, None, None)
    cases = {
        '{"order_id":"x","amount":NaN}': ("x", None, None, "nan", None, None),
        '{"order_id":"x","amount":"NaN"}': good,
        '{"order_id":"x","amount":"12.5"}': good,
        '{"order_id":"x","user_id":true,"product_id":{"a":1},"status":[1]}': good,
        '{"order_id":"x","user_id":12.50,"product_id":1e3,"amount":-2}': ("x", "12.50", "1e3", -2.0, None, None),
        ' {"order_id":"x", "Order_Id":"y", "more":{"order_id":"z"}} ': good,
        r'{"order_id":"a\"1, \\","user_id":"\u00e9 2: 3"}': ('a"1, \\', "é 2: 3", None, None, None, None),
        '{"order_id":"' + "1 " * 50_000 + '"}': ("1 " * 50_000, None, None, None, None, None),
    }
    unusable = [
        '{"order_id":"x"} trailing', '{"order_id":"x"}{"order_id":"y"}', '{"order_id":"x"},{"order_id":"y"}',
        '{"order_id":"x"}] [', '{"order_id":"x"},{"end":"end"}] [', "{'order_id':'x'}", '[{"order_id":"x"}]',
        "null", "3", "", '{"order_id":"x"', '{"order_id":012}', "{}",
    ]
    rows = [(bytearray(text, "utf-8"), 0, i) for i, text in enumerate([*cases, *unusable])]
    envelopes = spark.createDataFrame(rows, "value binary, partition int, offset long")
    decoded = ingest.decode_envelopes(envelopes, ORDERS).orderBy("kafka_offset").collect()
    got = [tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row[:6]) for row in decoded]
    assert got == [*cases.values()] + [(None,) * 6] * len(unusable)
    full = envelopes.withColumn("topic", F.lit("orders")).withColumn("timestamp", F.current_timestamp())
    reasons = {r["offset"]: r["reason"] for r in ingest.quarantine(full, ORDERS).collect()}
    expected = ["not_json_object"] * (len(unusable) - 1) + ["no_known_field"]
    assert reasons == dict(enumerate(expected, len(cases)))
    drift = {r["field_name"]: r["case_variant"] for r in ingest.field_drift(full, ORDERS).collect()}
    assert drift == {"Order_Id": True, "more": False}


def test_no_decodable_message_is_quarantined(spark):
    for feed in FEEDS.values():
        topic = read_topic(spark, data_dir("sf0.1"), feed)
        bad = ingest.quarantine(topic, feed).select("partition", "offset")
        decoded = ingest.decode_envelopes(topic, feed).filter(F.coalesce(*[F.col(c).cast("string") for c in feed.payload_columns]).isNotNull())
        assert decoded.join(bad, (F.col("partition") == F.col("kafka_partition")) & (F.col("offset") == F.col("kafka_offset"))).count() == 0


def test_decimal_text_is_exact(spark):
    # Made-up doubles: very small and very large ones keep all their digits.
    values = [1e-20, 527.77, 950000000.0, 1.0, 1e300]
    texts = spark.createDataFrame([(v,) for v in values], "x double").select(double_text(F.col("x"))).collect()
    assert [t[0] for t in texts][1:4] == ["527.77", "950000000", "1"]
    assert [float(t[0]) for t in texts] == values


def test_live_preview_shows_every_message_in_full(spark):
    src = data_dir("sf0.01")
    shown = []
    ingest.start_live_preview(spark, src, available_now=True, show=shown.append).awaitTermination()
    rows = ingest.orders_live_preview(spark, src).collect()
    assert len(rows) > 20
    assert sorted(shown) == sorted(" | ".join("null" if v is None else str(v) for v in row) for row in rows)


def test_catch_up_reads_only_recent_raw_rows(spark):
    src = data_dir("sf0.01")
    recent = ingest.within_topic(read_bronze(spark, src, ORDERS), read_topic(spark, src, ORDERS))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(kafka_offset" in plan.split("PushedFilters")[1]


def test_gap_report_keeps_partitions_with_only_late_messages(spark):
    # Made-up tables: all messages of partition 1 came after the last ingestion.
    raw = spark.sql("SELECT 0 AS kafka_partition, 5L AS kafka_offset, timestamp'2026-05-01 10:00:00' AS ingestion_timestamp")
    topic = spark.sql("SELECT p AS partition, 5L AS offset, t AS timestamp FROM VALUES (0, timestamp'2026-05-01 09:00:00'), (1, timestamp'2026-05-02 09:00:00') AS v(p, t)")
    got = {r.partition: (r.topic_messages, r.missing, r.raw_rows) for r in offset_gaps(raw, topic, ORDERS).collect()}
    assert got == {0: (1, 0, 1), 1: (0, 0, 0)}


def test_decode_batch_text_matches_raw_values(spark):
    assert ingest.decode_topic_batch(spark, data_dir("odd")).select("feed").distinct().count() == 3
    src = data_dir("sf0.01")
    decoded = ingest.decode_topic_batch(spark, src)
    orders = decoded.filter("feed = 'orders'")
    raw = read_bronze(spark, src, ORDERS).dropDuplicates(["kafka_partition", "kafka_offset"])
    joined = orders.join(raw, ["kafka_partition", "kafka_offset"])
    assert joined.count() > 0
    # Text forms agree with the raw values; doubles compare by value.
    bad = joined.filter(
        ~F.col("p1").eqNullSafe(F.col("order_id"))
        | ~F.col("p5").eqNullSafe(F.col("status"))
        | ~F.col("p4").cast("double").eqNullSafe(F.col("amount"))
    )
    assert bad.count() == 0


def test_kafka_starting_offsets_follow_the_raw_table(spark):
    import json

    raw = read_bronze(spark, data_dir("sf0.001"), ORDERS)
    offsets = json.loads(ingest.kafka_starting_offsets(raw, "orders"))["orders"]
    expected = {
        str(r["kafka_partition"]): r["m"] + 1
        for r in raw.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("m")).collect()
    }
    assert offsets == expected
