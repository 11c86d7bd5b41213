"""Reading the lake's input tables and copying tables out of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.feeds import Feed
from shoplake.sources.store import TableStore

FORMAT_CONF = "shoplake.table.format"
#: Folder and format of raw tables that were compacted; jobs read them instead of the source folder's.
RAW_DIR_CONF = "shoplake.raw.dir"
RAW_FORMAT_CONF = "shoplake.raw.format"
#: The compacted tables are laid out by this column, the UTC date of ingestion.
INGESTION_DAY = "ingestion_day"


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives in a source folder: ``<name>.parquet``, or ``<name>`` in other formats."""
    return f"{source_dir.rstrip('/')}/{name}{'.parquet' if fmt == 'parquet' else ''}"


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of a table stored at ``path`` in format ``fmt``."""
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a source folder in the session's table format, Parquet unless set."""
    fmt = spark.conf.get(FORMAT_CONF, "parquet")
    return table_scan(spark, table_path(source_dir, name, fmt), fmt)


def _compacted(spark: SparkSession, feed: Feed) -> DataFrame | None:
    """The compacted raw table of a feed if the session names a folder with one."""
    root = spark.conf.get(RAW_DIR_CONF, None)
    store = TableStore(spark, root) if root else None
    if store is None or not store.exists(feed.bronze_table):
        return None
    return store.read(feed.bronze_table, spark.conf.get(RAW_FORMAT_CONF, "parquet"))


def read_bronze(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """The raw (bronze) table of a feed."""
    compacted = _compacted(spark, feed)
    return read_table(spark, source_dir, feed.bronze_table) if compacted is None else compacted.drop(INGESTION_DAY)


def read_bronze_day(spark: SparkSession, source_dir: str, feed: Feed, day: dt.date) -> DataFrame:
    """The raw rows of a feed that were ingested on a UTC day; of a compacted table, only that day is read."""
    compacted = _compacted(spark, feed)
    if compacted is None:
        return read_table(spark, source_dir, feed.bronze_table).where(F.to_date("ingestion_timestamp") == F.lit(day))
    return compacted.where(F.col(INGESTION_DAY) == F.lit(day)).drop(INGESTION_DAY)


def read_topic(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """A feed's topic as a static table of message envelopes."""
    return read_table(spark, source_dir, feed.topic_table)


def export_table(df: DataFrame, dest: str, fmt: str = "parquet") -> tuple[int, int]:
    """Write ``df`` to a new folder ``dest`` and report (rows read back, data files).

    The destination must not exist yet: an export never replaces or deletes
    anything at a caller's path.
    """
    df.write.format(fmt).mode("errorifexists").save(dest)
    back = df.sparkSession.read.format(fmt).load(dest)
    return back.count(), len(back.inputFiles())
