"""Raw-table ingest: decode topic messages into the append-only raw tables.

The same decoding serves the streaming ingest, the batch backfill and the live
preview, so all three agree row for row.  The streaming ingest is stateless and
runs in append mode; its checkpoint records consumed offsets, so a restart
resumes where the last run stopped and no message is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.feeds import FEEDS, INVENTORY, ORDERS, SESSIONS, Feed
from shoplake.functions import decode_json, json_field_names
from shoplake.session import STORE_CONF, store_dir, use_utc
from shoplake.sources import TableStore, read_bronze, read_topic
from shoplake.sources.topics import publish, to_messages, topic_stream, value_text


def decode_envelopes(envelopes: DataFrame, feed: Feed) -> DataFrame:
    """Decode message values into the feed's payload columns, keeping the source position."""
    return envelopes.select(
        decode_json("value", feed.payload_schema).alias("_p"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
    ).select("_p.*", "kafka_partition", "kafka_offset")


def to_bronze(envelopes: DataFrame, feed: Feed, ingested_at: Column | None = None) -> DataFrame:
    """Raw-table rows: decoded payload, source position and ingestion time.

    In a stream ``current_timestamp()`` is the micro-batch time, shared by all
    rows of the batch.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return decode_envelopes(envelopes, feed).withColumn("ingestion_timestamp", stamp)


def start_bronze_ingest(
    stream: DataFrame,
    feed: Feed,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start appending decoded messages to the raw table at ``table_path``.

    ``available_now`` processes what the source holds and stops, which suits a
    scheduled catch-up; otherwise the query keeps running on the default trigger.
    """
    writer = (
        to_bronze(stream, feed)
        .writeStream.outputMode("append")
        .format(fmt)
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Sink folder and checkpoint folder of a streaming job over ``source_dir``."""
    root = store_dir(spark, source_dir)
    return f"{root}/streams/{name}", f"{root}/streams/_checkpoints/{name}"


def ingest_bronze(
    spark: SparkSession, source_dir: str, feed: Feed, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Stream a feed's topic from its earliest offset into its raw table and return the table.

    ``fmt="kafka"`` reads the topic from the broker that ``options`` name.
    """
    use_utc(spark)
    table, checkpoint = stream_paths(spark, source_dir, feed.bronze_table)
    query = start_bronze_ingest(topic_stream(spark, source_dir, feed, fmt, options), feed, table, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(table)


def ingest_orders_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order messages into the raw orders table."""
    return ingest_bronze(spark, source_dir, ORDERS)


def ingest_sessions_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream page-view messages into the raw sessions table."""
    return ingest_bronze(spark, source_dir, SESSIONS)


def ingest_inventory_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream inventory messages into the raw inventory table."""
    return ingest_bronze(spark, source_dir, INVENTORY)


def resume_positions(raw: DataFrame) -> DataFrame:
    """Per partition, the next offset after the last one the raw table holds."""
    return raw.groupBy(F.col("kafka_partition").alias("partition")).agg(
        (F.max("kafka_offset") + 1).alias("next_offset")
    )


def topic_positions(raw: DataFrame, topic: DataFrame) -> DataFrame:
    """Where to resume each partition of a topic, and how many messages wait there.

    Partitions that the raw table has never held start at the first message that the
    topic has.  ``may_have_lost`` marks those whose next message the topic no longer holds.
    """
    first = topic.groupBy("partition").agg(F.min("offset").alias("first_offset"))
    held = resume_positions(raw).withColumnRenamed("partition", "_held")
    start = F.greatest("first_offset", "next_offset")  # of those that are not null
    positions = first.join(held, F.col("partition") == F.col("_held"), "left").select(
        "partition",
        "first_offset",
        (F.col("next_offset") - 1).alias("ingested_offset"),
        start.alias("start_offset"),
        F.coalesce(F.col("next_offset") < F.col("first_offset"), F.lit(False)).alias("may_have_lost"),
    )
    messages = topic.groupBy("partition", "offset").count().join(positions, "partition")  # a message once, copies or not
    return messages.groupBy(*positions.columns).agg(F.count_if(F.col("offset") >= F.col("start_offset")).alias("pending")).select(
        "partition", "first_offset", "ingested_offset", "start_offset", "pending", "may_have_lost"
    )


def topic_resume_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where a restarted ingest must begin in every partition of the three topics."""
    frames = [
        topic_positions(read_bronze(spark, source_dir, f), read_topic(spark, source_dir, f)).select(F.lit(f.name).alias("feed"), "*")
        for f in FEEDS.values()
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


#: What the Kafka connector takes for a partition's earliest message.
EARLIEST = -2


def kafka_starting_offsets(raw: DataFrame, topic: str, partitions: Iterable[int] = ()) -> str:
    """Kafka ``startingOffsets`` JSON that resumes each partition after the raw table's last offset.

    ``partitions`` are those that the topic has; the connector wants them all named.
    One that the raw table has never held starts at its earliest message.  One row per
    partition reaches the driver.  Without any partition the topic is read from its begin.
    """
    positions = dict.fromkeys(map(str, partitions), EARLIEST)
    positions |= {str(r["partition"]): int(r["next_offset"]) for r in resume_positions(raw).collect()}
    return json.dumps({topic: positions}) if positions else "earliest"


def resume_kafka_ingest(
    spark: SparkSession,
    raw: DataFrame,
    feed: Feed,
    table_path: str,
    checkpoint: str,
    options: dict[str, str],
    partitions: Iterable[int] = (),
) -> StreamingQuery:
    """Catch a raw table up from Kafka, starting each partition after its last ingested offset.

    ``partitions`` are all that the topic has now, those added since the last run included.
    """
    opts = dict(options)
    opts["startingOffsets"] = kafka_starting_offsets(raw, feed.topic, partitions)
    stream = topic_stream(spark, "", feed, "kafka", opts)
    return start_bronze_ingest(stream, feed, table_path, checkpoint)


def within_topic(raw: DataFrame, topic: DataFrame) -> DataFrame:
    """Raw rows at or after the topic's least offset of their partition.

    A topic keeps only recent messages.  The least offsets, one per partition, become
    a plain filter, so the scan of the raw table skips what is older.
    """
    least = topic.where("partition is not null").groupBy("partition").agg(F.min("offset").alias("least")).collect()
    recent = F.lit(False)
    for row in least:
        recent = recent | ((F.col("kafka_partition") == row["partition"]) & (F.col("kafka_offset") >= row["least"]))
    return raw.filter(recent)


def unseen_messages(raw: DataFrame, topic: DataFrame) -> DataFrame:
    """Topic messages whose (partition, offset) appears in no raw row."""
    held = within_topic(raw, topic).select(
        F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")
    )
    return topic.join(held, ["partition", "offset"], "left_anti")


def append_unseen(
    raw: DataFrame, topic: DataFrame, feed: Feed, target: str, run_time: dt.datetime | None = None
) -> DataFrame:
    """Append to the raw table at ``target`` every topic message it does not hold yet.

    Returns the rows appended by this run.  A second run with no new messages
    appends nothing, because every message is then held.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    stamp = F.lit(run_time).cast("timestamp")
    new_rows = to_bronze(unseen_messages(raw, topic), feed, stamp)
    new_rows.write.mode("append").parquet(target)
    return raw.sparkSession.read.parquet(target).filter(F.col("ingestion_timestamp") == stamp)


def raw_with_appends(spark: SparkSession, source_dir: str, feed: Feed, appended_root: str) -> tuple[DataFrame, str]:
    """A feed's raw table: the source folder's rows plus rows appended under ``appended_root``."""
    appended = f"{appended_root.rstrip('/')}/{feed.bronze_table}"
    raw = read_bronze(spark, source_dir, feed)
    store = TableStore(spark, appended_root)
    fs, p = store.filesystem(appended)
    if fs.exists(p):
        raw = raw.unionByName(spark.read.parquet(appended))
    return raw, appended


def catch_up_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for the rows that catch-up runs append: lasting in a named store, else new for each run."""
    if spark.conf.get(STORE_CONF, None):
        return f"{store_dir(spark, source_dir)}/appended"
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{store_dir(spark, source_dir)}/appended/{stamp}"


def resume_ingest(spark: SparkSession, source_dir: str, feed: Feed, appended_root: str | None = None) -> DataFrame:
    """Catch a raw table up with its topic, appending only unseen messages.

    Appended rows go under ``appended_root``; pass the same folder on every run
    so a rerun sees what earlier runs appended.  By default it lies in the store
    folder that the session names; without one each call starts a new folder, i.e.
    resumes from the raw table as the source folder holds it.
    """
    use_utc(spark)
    root = appended_root or catch_up_root(spark, source_dir)
    raw, appended = raw_with_appends(spark, source_dir, feed, root)
    return append_unseen(raw, read_topic(spark, source_dir, feed), feed, appended)


def resume_orders_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restart order ingest: append exactly the topic messages the raw orders table lacks."""
    return resume_ingest(spark, source_dir, ORDERS)


PREVIEW_START = "2026-06-30T00:00:00Z"


def live_preview_rows(envelopes: DataFrame, start: str = PREVIEW_START) -> DataFrame:
    """Order messages at or after ``start`` as the six decoded payload columns."""
    arriving = envelopes.filter(F.col("timestamp") >= F.to_timestamp(F.lit(start)))
    return decode_envelopes(arriving, ORDERS).select(*ORDERS.payload_columns)


def start_live_preview(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    available_now: bool = False,
    show: Callable[[str], None] = print,
) -> StreamingQuery:
    """Print every newly arriving order message in full; nothing is stored.

    Against Kafka the stream starts at the latest offset.  Against envelope
    files it prints the messages from :data:`PREVIEW_START` on.  With
    ``available_now`` it prints what is there and stops.  Rows reach the driver
    one partition at a time.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts["startingOffsets"] = "latest"
        stream = topic_stream(spark, source_dir, ORDERS, fmt, opts)
        rows = decode_envelopes(stream, ORDERS).select(*ORDERS.payload_columns)
    else:
        rows = live_preview_rows(topic_stream(spark, source_dir, ORDERS, fmt, opts))

    def show_all(batch: DataFrame, batch_id: int) -> None:
        for row in batch.toLocalIterator():
            show(" | ".join("null" if value is None else str(value) for value in row))

    writer = rows.writeStream.foreachBatch(show_all)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def orders_live_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows the live preview shows: order messages from the preview start, payload only."""
    use_utc(spark)
    return live_preview_rows(read_topic(spark, source_dir, ORDERS))


def decode_batch(envelopes: DataFrame, feed: Feed) -> DataFrame:
    """A whole topic decoded in one batch, payload values as text p1 to p6."""
    decoded = decode_envelopes(envelopes, feed)
    texts = [value_text(F.col(n), t).alias(f"p{i}") for i, (n, t) in enumerate(feed.payload_fields, 1)]
    return decoded.select(F.lit(feed.name).alias("feed"), *texts, "kafka_partition", "kafka_offset")


def decode_topic_batch(spark: SparkSession, source_dir: str, feed: str | None = None) -> DataFrame:
    """Backfill decode of one topic, or of all three when ``feed`` is None, with the streaming ingest's rules."""
    feeds = [FEEDS[feed]] if feed else list(FEEDS.values())
    frames = [decode_batch(read_topic(spark, source_dir, f), f) for f in feeds]
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out


def quarantine_reason(feed: Feed) -> Column:
    """Why a message's payload cannot be used at all, or null when it can."""
    text = F.col("value").cast("string")
    keys = json_field_names("value")
    known = F.array(*[F.lit(c) for c in feed.payload_columns])
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(keys.isNull(), F.lit("not_json_object"))
        .when(~F.arrays_overlap(keys, known), F.lit("no_known_field"))
    )


def quarantine(envelopes: DataFrame, feed: Feed) -> DataFrame:
    """Messages with an unusable payload, with the reason and the raw text."""
    return (
        envelopes.withColumn("reason", quarantine_reason(feed))
        .filter(F.col("reason").isNotNull())
        .select(
            "topic",
            "partition",
            "offset",
            "reason",
            F.make_valid_utf8(F.col("value").cast("string")).alias("raw_text"),
            "timestamp",
        )
    )


def bad_payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside unusable messages of the three topics in a side table."""
    frames = [quarantine(read_topic(spark, source_dir, f), f) for f in FEEDS.values()]
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return TableStore(spark, store_dir(spark, source_dir)).save_and_register("bad_payloads", out)


def field_drift(envelopes: DataFrame, feed: Feed) -> DataFrame:
    """Top-level JSON field names outside the feed's schema, with counts and first and last sighting."""
    keys = json_field_names("value")
    declared = [F.lit(c) for c in feed.payload_columns]
    lowered = F.array(*[F.lit(c.lower()) for c in feed.payload_columns])
    names = envelopes.select(
        "topic", "timestamp", F.explode(F.array_distinct(keys)).alias("field_name")
    ).filter(~F.col("field_name").isin(declared))
    return names.groupBy("topic", "field_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).withColumn("case_variant", F.array_contains(lowered, F.lower("field_name")))


def payload_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undeclared payload field names seen on the three topics."""
    frames = [field_drift(read_topic(spark, source_dir, f), f) for f in FEEDS.values()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def publish_table_as_messages(
    spark: SparkSession,
    source_dir: str,
    columns: list[str] | None = None,
    topic: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish the raw orders table's rows as producer-format messages; returns the messages.

    They go to the Kafka topic ``topic`` of the broker that ``options`` name, or to
    envelope files in the store if there is none.
    """
    messages = to_messages(read_bronze(spark, source_dir, ORDERS), columns or ORDERS.payload_columns)
    if topic:
        publish(messages, topic, "kafka", options)
        return messages
    store = TableStore(spark, store_dir(spark, source_dir))
    store.write("published_orders", messages)
    return store.read("published_orders")


# Expected-result SQL (DuckDB): one SELECT per feed over its topic and raw table.
TOPIC_RESUME_POSITIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS feed, partition, first_offset, ingested_offset, start_offset, "
    f"(SELECT count(DISTINCT t.offset) FROM {f.topic_table} t WHERE t.partition = p.partition AND t.offset >= start_offset) AS pending, "
    "coalesce(ingested_offset + 1 < first_offset, false) AS may_have_lost "
    "FROM (SELECT *, greatest(first_offset, coalesce(ingested_offset + 1, first_offset)) AS start_offset "
    f'FROM (SELECT partition, min("offset") AS first_offset FROM {f.topic_table} GROUP BY partition) a '
    f"LEFT JOIN (SELECT kafka_partition, max(kafka_offset) AS ingested_offset FROM {f.bronze_table} GROUP BY 1) b "
    "ON a.partition = b.kafka_partition) p"
    for f in FEEDS.values()
)
