"""Topics: message envelopes read as a static table or as a stream, and publishing.

A topic is either a Kafka topic (format ``kafka``, needs the Spark Kafka
connector) or a folder or file of Parquet envelopes with Kafka's columns
``key, value, topic, partition, offset, timestamp, timestampType``.  The file
form is what a backfill or a test reads; both give the same envelope columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shoplake.feeds import Feed
from shoplake.sources.tables import table_path

ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def topic_stream(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A feed's topic as a stream from its earliest offset.

    With ``fmt="kafka"`` this subscribes to the feed's topic; ``options`` carry
    the connector settings (``kafka.bootstrap.servers`` and so on).  Otherwise
    it streams Parquet envelope files, oldest first.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", feed.topic)
        reader = reader.option("startingOffsets", options.pop("startingOffsets", "earliest"))
        return reader.options(**options).load()
    path = table_path(source_dir, feed.topic_table)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(**options)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single envelope file: stream its folder, restricted to that file name.
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def double_text(x: Column) -> Column:
    """A double as plain decimal text of its shortest round-trip digits (``950000000``, ``527.77``).

    NaN and infinities keep their names; values too large or too small for plain
    digits keep Spark's exponent form.
    """
    s = x.cast("string")
    exact = s.try_cast("decimal(38,18)")
    plain = F.when(exact.cast("double") == x, exact.cast("string"))
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", "")
    return F.when(x.isNull(), None).when(plain.isNull(), s).otherwise(trimmed)


def value_text(x: Column, data_type: str) -> Column:
    """A payload value as text: strings unchanged, ints in digits, doubles via :func:`double_text`."""
    if data_type == "double":
        return double_text(x)
    return x.cast("string")


def to_messages(
    df: DataFrame, columns: list[str] | None = None, time_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
) -> DataFrame:
    """One unkeyed JSON message per row, in the producers' format.

    The value holds the listed columns by name and in order; nulls are written
    as JSON null, never omitted; NaN and infinities are written bare, as the
    producers do; timestamps become ISO text with microseconds.
    """
    columns = columns or df.columns
    types = dict(df.dtypes)

    def member(name: str) -> Column:
        value = F.date_format(name, time_format) if types[name].startswith("timestamp") else F.col(name)
        text = F.to_json(F.struct(value.alias(name)), {"ignoreNullFields": "false"})
        if types[name] in ("double", "float"):
            text = F.regexp_replace(text, r':"(NaN|-?Infinity)"\}$', ":$1}")
        return F.substr(text, F.lit(2), F.length(text) - 2)

    value = F.concat(F.lit("{"), F.concat_ws(",", *map(member, columns)), F.lit("}"))
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write messages to a Kafka topic (``fmt="kafka"``, ``target`` the topic) or as envelope files."""
    if fmt == "kafka":
        messages.write.format("kafka").option("topic", target).options(**(options or {})).save()
    else:
        messages.write.format(fmt).mode("errorifexists").options(**(options or {})).save(target)
