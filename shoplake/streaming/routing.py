"""Pass live messages on to clean topics and topics of rejects.

Every message goes to one target: usable ones to the source topic's clean topic, keyed
by their record's id so that its updates stay in order; all others, with the first
reason against them, to its topic of rejects.  Values are passed on byte for byte.

One stream reads all topics and writes all targets, so that its checkpoint covers them
together: after a stop, wherever it came, the interrupted micro-batch runs again.  The
file form then still has each message once; a Kafka topic may get some again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplake.feeds import FEEDS, Feed
from shoplake.functions import decode_json
from shoplake.operators.cleaning import rejection_reason
from shoplake.session import use_utc
from shoplake.sources.topics import topic_stream
from shoplake.streaming.ingest import quarantine_reason
from shoplake.streaming.live import live_root

ROUTED = "topic string, partition int, offset long, target string, key binary, value binary, reason string"


def routed(envelopes: DataFrame, feed: Feed, clean: str = ".clean", rejected: str = ".rejected") -> DataFrame:
    """The messages of a feed's topic with their target, new key and the reason against them."""
    decoded = envelopes.select(
        "topic", "partition", "offset", "value", quarantine_reason(feed).alias("_unusable"), decode_json("value", feed.payload_schema).alias("_payload")
    ).select("topic", "partition", "offset", "value", "_unusable", "_payload.*")
    judged = decoded.withColumn("reason", F.coalesce("_unusable", rejection_reason(feed)))
    usable = F.col("reason").isNull()
    return judged.select(
        "topic",
        "partition",
        "offset",
        F.concat("topic", F.when(usable, F.lit(clean)).otherwise(F.lit(rejected))).alias("target"),
        F.when(usable, F.encode(feed.key, "UTF-8")).alias("key"),
        "value",
        "reason",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Routed messages as the Kafka connector writes them: target as the topic, the reason as a header."""
    reason = F.struct(F.lit("reason").alias("key"), F.encode("reason", "UTF-8").alias("value"))
    return messages.select(F.col("target").alias("topic"), "key", "value", F.when(F.col("reason").isNotNull(), F.array(reason)).alias("headers"))


def routing_writer(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    path: str | None = None,
    read_options: dict[str, str] | None = None,
    write_options: dict[str, str] | None = None,
    clean: str = ".clean",
    rejected: str = ".rejected",
) -> DataStreamWriter:
    """A stream that routes all topics, ready to start.

    ``read_options`` name the Kafka broker to read from, ``write_options`` the one to
    write to, each with any other connector settings.  Without them the topics are
    envelope files in ``source_dir``, and the targets folders of such files under ``path``.
    """
    use_utc(spark)
    fmt = "kafka" if read_options else "parquet"
    streams = [routed(topic_stream(spark, source_dir, f, fmt, read_options), f, clean, rejected) for f in FEEDS.values()]
    messages = reduce(DataFrame.unionByName, streams)
    if write_options:
        writer = to_kafka(messages).writeStream.format("kafka").options(**write_options)
    else:
        writer = messages.writeStream.format("parquet").partitionBy("target").option("path", path)
    return writer.outputMode("append").option("checkpointLocation", checkpoint)


def route_topic_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route every message that the three topics hold and return the routed messages."""
    root = live_root(spark, source_dir)
    path = f"{root}/routed_messages"
    routing_writer(spark, source_dir, f"{root}/_checkpoints/routed_messages", path).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(ROUTED).parquet(path).select("topic", "partition", "offset", "target", "key", "value", "reason")
