"""Live monitoring streams over the topics.

Each query decodes a topic exactly like the raw ingest, drops repeated messages,
keeps one stateful aggregation, and runs in update mode: every micro-batch appends
the groups that it changed to a sink table, marked with the batch's number.  The
current figures of a group are those of its latest batch, so a micro-batch replayed
after a failure changes nothing; the checkpoint records consumed offsets and
operator state, so a restart resumes without double counting.

No group holds a set of its messages or users: distinct orders and users are
groups of their own, which the report over the sink table counts.

Lateness is measured by arrival, not by event time: producers' clocks run ahead at
times, and a message dated in the future must not make later ones count as late.  So
watermarks follow the arrival time, groups carry the day on which their messages
arrived, and state older than the lateness allowance is dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.feeds import FEEDS, INVENTORY, ORDERS, SESSIONS, Feed
from shoplake.functions import decode_json, money_sum, parse_event_time
from shoplake.operators.cleaning import is_valid
from shoplake.plans.inventory import STOCK_SIGNS, signed_quantity
from shoplake.session import store_dir, use_utc
from shoplake.sources import TableStore
from shoplake.sources.topics import topic_stream
from shoplake.streaming.ingest import decode_envelopes

LATENESS = "21 days"
#: How long a continuously merged table keeps the versions it replaced.
KEEP_VERSIONS = dt.timedelta(hours=1)
#: Change this with the rules of any live query: old state and results don't fit new rules.
RULES_VERSION = "rules-4"


def decoded_stream(spark: SparkSession, source_dir: str, feed: Feed, fmt: str = "parquet", options=None) -> DataFrame:
    """A feed's topic as a stream of decoded rows with position, arrival time and parsed event time."""
    envelopes = topic_stream(spark, source_dir, feed, fmt, options)
    decoded = envelopes.select(
        decode_json("value", feed.payload_schema).alias("_p"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_time"),
        "topic",
    ).select("_p.*", "kafka_partition", "kafka_offset", "arrival_time", "topic")
    return decoded.withColumn("event_time", parse_event_time("timestamp"))


def qualified(stream: DataFrame, feed: Feed, need_time: bool = True) -> DataFrame:
    """Rows passing the clean-table rules one by one, with an event time when ``need_time``."""
    out = stream.filter(is_valid(feed))
    return out.filter(F.col("event_time").isNotNull()) if need_time else out


def live_root(spark: SparkSession, source_dir: str) -> str:
    """Folder of the live sinks and checkpoints, apart for each version of the rules."""
    return f"{store_dir(spark, source_dir)}/live/{RULES_VERSION}"


def run_upsert_stream(
    spark: SparkSession, source_dir: str, name: str, aggregated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an update-mode aggregation over everything available; the latest row of each group ever seen."""
    root = live_root(spark, source_dir)
    table = f"{root}/{name}"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    query: StreamingQuery = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    figures = [c for c in aggregated.columns if c not in keys]
    latest = spark.read.parquet(table).groupBy(*keys).agg(F.max_by(F.struct(*figures), "batch_id").alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*aggregated.columns)


def without_repeats(stream: DataFrame, identity: Sequence[str]) -> DataFrame:
    """The first of all messages that are equal in ``identity`` and arrive within the lateness allowance."""
    return stream.withWatermark("arrival_time", LATENESS).dropDuplicatesWithinWatermark(list(identity))


def _arrival_day() -> Column:
    return F.window("arrival_time", "1 day").alias("arrived")


def order_windows(stream: DataFrame) -> DataFrame:
    """Per order, product, hourly event-time window and day of arrival: its different messages and their amount."""
    messages = without_repeats(qualified(stream, ORDERS), ["order_id", "status", "timestamp"])
    agg = messages.groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "product_id", "order_id", _arrival_day()).agg(
        F.count(F.lit(1)).alias("events"), money_sum("amount").alias("amount")
    )
    end = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end")
    return agg.select("window_start", end, "product_id", "order_id", "arrived", "events", "amount")


def stream_product_order_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live order activity per product in hourly event-time windows."""
    use_utc(spark)
    windows = order_windows(decoded_stream(spark, source_dir, ORDERS))
    keys = ["window_start", "window_end", "product_id"]
    orders = run_upsert_stream(spark, source_dir, "order_windows", windows, [*keys, "order_id", "arrived"])
    return orders.groupBy(*keys).agg(
        F.sum("events").alias("events"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("amount").cast("double").alias("amount_sum"),
    )


def user_views(stream: DataFrame) -> DataFrame:
    """Different views per user, device and day of arrival in ten-minute windows sliding every five minutes."""
    views = without_repeats(qualified(stream, SESSIONS), ["session_id", "duration_seconds", "timestamp"])
    # Each view is in two windows.  Spark takes one window() per operator, and the day of arrival needs it.
    start = F.window("event_time", "5 minutes").start
    placed = views.withColumn("window_start", F.explode(F.array(start, start - F.expr("INTERVAL 5 MINUTES"))))
    agg = placed.groupBy("window_start", "device", "user_id", _arrival_day()).agg(F.count(F.lit(1)).alias("views"))
    end = (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end")
    return agg.select("window_start", end, "device", "user_id", "arrived", "views")


def stream_device_sliding_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live page views per device in sliding ten-minute windows."""
    use_utc(spark)
    windows = user_views(decoded_stream(spark, source_dir, SESSIONS))
    keys = ["window_start", "window_end", "device"]
    users = run_upsert_stream(spark, source_dir, "user_views", windows, [*keys, "user_id", "arrived"])
    return users.groupBy(*keys).agg(F.sum("views").alias("views"), F.count_distinct("user_id").alias("users"))


def stock_levels(stream: DataFrame, signs: dict[str, int] = STOCK_SIGNS) -> DataFrame:
    """Running net stock per product and warehouse over collapsed movement messages."""
    moves = qualified(stream, INVENTORY, need_time=False).dropDuplicates(INVENTORY.payload_columns)
    return moves.groupBy("product_id", "warehouse_id").agg(
        F.sum(signed_quantity(signs)).cast("long").alias("net"),
        F.count(F.lit(1)).alias("events"),
        F.max("event_time").alias("last_movement"),
    )


def stream_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live net stock level per product and warehouse."""
    use_utc(spark)
    agg = stock_levels(decoded_stream(spark, source_dir, INVENTORY))
    return run_upsert_stream(spark, source_dir, "stock_levels", agg, ["product_id", "warehouse_id"])


def arrival_flags(stream: DataFrame) -> DataFrame:
    """Per message: its topic, arrival hour and whether its event time is missing, stale or ahead."""
    lag = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    return stream.select(
        "topic",
        "arrival_time",
        F.col("event_time").isNull().alias("no_time"),
        F.coalesce(lag > 3600 * 1_000_000, F.lit(False)).alias("late"),
        F.coalesce(lag < -60 * 1_000_000, F.lit(False)).alias("ahead"),
    )


def arrival_lag(streams: list[DataFrame]) -> DataFrame:
    """Messages per topic and arrival hour, with counts of missing, stale and early event times.

    There is no watermark, since one topic running ahead would drop the messages of
    another; the state is one small row per topic and hour.
    """
    flags = arrival_flags(streams[0])
    for s in streams[1:]:
        flags = flags.unionByName(arrival_flags(s))
    return (
        flags.groupBy("topic", F.window("arrival_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("no_time").alias("no_time"),
            F.count_if("late").alias("late"),
            F.count_if("ahead").alias("ahead"),
        )
        .select("topic", F.col("w").start.alias("hour"), "messages", "no_time", "late", "ahead")
    )


def stream_arrival_lag_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic and arrival hour, messages arriving with stale, future or missing event times."""
    use_utc(spark)
    streams = [decoded_stream(spark, source_dir, f) for f in FEEDS.values()]
    return run_upsert_stream(spark, source_dir, "arrival_lag", arrival_lag(streams), ["topic", "hour"])


def stream_dedup_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emit each order id once from the orders topic, appending to a sink table.

    The seen ids are streaming state kept in the checkpoint, so a restart
    never emits an id again.  That state holds every id ever seen.
    """
    use_utc(spark)
    decoded = decode_envelopes(topic_stream(spark, source_dir, ORDERS), ORDERS)
    firsts = decoded.filter(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    root = live_root(spark, source_dir)
    query = (
        firsts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/dedup_orders")
        .option("checkpointLocation", f"{root}/_checkpoints/dedup_orders")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/dedup_orders")


def stream_silver(
    spark: SparkSession, source_dir: str, feed: Feed, fmt: str = "parquet", options=None, buckets: int = 8
) -> DataFrame:
    """Keep a feed's clean table current from its topic, micro-batch by micro-batch.

    Each micro-batch is decoded into raw-table rows and merged into the clean
    table through the per-id survivor table, so the clean table always equals a
    full rebuild over every message seen so far (dedup before validation,
    least position wins).  A replayed micro-batch merges rows already merged
    and changes nothing.  Versions replaced more than :data:`KEEP_VERSIONS` ago go, so
    that storage stays level while readers of a recent one can finish.  The table starts
    empty, so ``buckets`` tells into how many parts it is split.
    """
    from shoplake.plans.incremental import CleanTableMerger
    from shoplake.streaming.ingest import to_bronze

    use_utc(spark)
    store = TableStore(spark, f"{live_root(spark, source_dir)}/{feed.silver_table}")
    merger = CleanTableMerger(store, feed, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        run_time = dt.datetime.now(dt.timezone.utc)
        batch = batch.persist()
        if not store.exists(merger.name):
            merger.initialize(batch.limit(0), run_time)
        merger.merge_rows(batch, run_time)
        batch.unpersist()
        merger.expire(run_time - KEEP_VERSIONS)

    query = (
        to_bronze(topic_stream(spark, source_dir, feed, fmt, options), feed)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return merger.clean()


def stream_silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders maintained continuously from the orders topic."""
    return stream_silver(spark, source_dir, ORDERS)


def order_views(orders: DataFrame, views: DataFrame, before: int = 1800) -> DataFrame:
    """Every live order with each view of the same user in the ``before`` seconds up to it.

    Time is cut into slots of that length; an order looks into its own slot and the one
    before.  User and slot are the join key, so the messages of a very active user
    spread over many tasks.  Both sides wait in state for messages that arrive up to
    the lateness allowance later, so it doesn't matter which of the two comes first.
    """
    slot = F.floor(F.unix_seconds("event_time") / before)
    ordered = qualified(orders, ORDERS).select(
        "order_id", "user_id", F.col("event_time").alias("order_timestamp"), F.col("arrival_time").alias("ordered_at"),
        F.explode(F.array(slot, slot - 1)).alias("slot"),
    ).withWatermark("ordered_at", LATENESS)
    viewed = qualified(views, SESSIONS).select(
        F.col("user_id").alias("viewer"), F.col("event_time").alias("view_timestamp"), "session_id", "page_viewed", "device",
        F.col("arrival_time").alias("viewed_at"), slot.alias("view_slot"),
    ).withWatermark("viewed_at", LATENESS)
    span = F.unix_micros("order_timestamp") - F.unix_micros("view_timestamp")
    allowance = F.expr(f"INTERVAL {LATENESS}")
    matches = (
        (F.col("user_id") == F.col("viewer"))
        & (F.col("slot") == F.col("view_slot"))
        & span.between(0, before * 1_000_000)
        & F.col("viewed_at").between(F.col("ordered_at") - allowance, F.col("ordered_at") + allowance)
    )
    return ordered.join(viewed, matches).drop("viewer", "slot", "view_slot", "ordered_at", "viewed_at")


def latest_views(matches: DataFrame) -> DataFrame:
    """The latest view before each order; of views at the same time, the one with the greatest session id."""
    view = F.struct("view_timestamp", "session_id", "page_viewed", "device")
    gap = F.unix_seconds("order_timestamp") - F.unix_seconds("view_timestamp")
    return (
        matches.groupBy("order_id", "user_id", "order_timestamp")
        .agg(F.max(view).alias("_view"))
        .select("order_id", "user_id", "order_timestamp", "_view.*")
        .withColumn("gap_seconds", gap)
    )


def stream_order_session_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live orders that follow a page view of the same user within thirty minutes, with the latest such view."""
    use_utc(spark)
    joined = order_views(decoded_stream(spark, source_dir, ORDERS), decoded_stream(spark, source_dir, SESSIONS))
    root = live_root(spark, source_dir)
    query = (
        joined.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/order_session_join")
        .option("checkpointLocation", f"{root}/_checkpoints/order_session_join")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_views(spark.read.parquet(f"{root}/order_session_join"))
