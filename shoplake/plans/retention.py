"""Keep storage level: compact the raw tables and remove old versions of the clean tables."""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.feeds import FEEDS, Feed
from shoplake.operators.cleaning import POSITION, keep_first
from shoplake.plans.silver import clean_feed
from shoplake.session import store_dir, use_utc
from shoplake.sources import TableStore, read_bronze
from shoplake.sources.tables import INGESTION_DAY

EXPIRE_NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
KEEP_DAYS = 7


def one_row_per_message(raw: DataFrame, feed: Feed) -> DataFrame:
    """The first ingested row of each source position, with its day of ingestion."""
    order = [F.col(c).asc_nulls_first() for c in ("ingestion_timestamp", *feed.payload_columns)]
    return keep_first(raw.select(*feed.raw_columns), POSITION, order).withColumn(INGESTION_DAY, F.to_date("ingestion_timestamp"))


def compact_raw_table(raw: DataFrame, feed: Feed, store: TableStore, fmt: str = "parquet") -> DataFrame:
    """Write a compacted copy of a raw table to ``store`` and return it read back.

    It has a folder for each day of ingestion, with files of a sensible size whatever
    the day's share of the rows.  The copy becomes the store's current version only
    after it was read back with one row for every message of the old table.
    """
    messages = raw.select(*POSITION).distinct().count()

    def check(written: DataFrame) -> None:
        rows = written.count()
        if rows != messages:
            raise RuntimeError(f"compacted {feed.bronze_table} has {rows} rows for {messages} messages")

    compacted = one_row_per_message(raw, feed).hint("rebalance", INGESTION_DAY)
    store.write(feed.bronze_table, compacted, fmt, [INGESTION_DAY], check)
    return store.read(feed.bronze_table, fmt)


def compact_raw_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet", dest: str | None = None) -> DataFrame:
    """Compact the three raw tables into the store ``dest``; rows before and after per feed and day of ingestion.

    Later jobs read the new tables once the session's ``shoplake.raw.dir`` names ``dest``
    and ``shoplake.raw.format`` the format.  The old tables stay as they are.
    """
    use_utc(spark)
    store = TableStore(spark, dest or f"{store_dir(spark, source_dir)}/compacted-{fmt}")
    reports = []
    for feed in FEEDS.values():
        raw = read_bronze(spark, source_dir, feed)
        after = compact_raw_table(raw, feed, store, fmt).groupBy(F.col(INGESTION_DAY).alias("day")).agg(F.count("*").alias("_after"))
        before = raw.groupBy(F.to_date("ingestion_timestamp").alias("day")).agg(F.count("*").alias("rows_before"))
        rows_after = F.coalesce("_after", F.lit(0).cast("long"))
        reports.append(
            before.join(after, "day", "left").select(
                F.lit(feed.name).alias("feed"), "day", "rows_before",
                rows_after.alias("rows_after"), (F.col("rows_before") - rows_after).alias("rows_removed"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _next_month(time: dt.datetime) -> dt.datetime:
    return time + dt.timedelta(days=calendar.monthrange(time.year, time.month)[1])


def build_monthly_versions(raw: DataFrame, feed: Feed, store: TableStore) -> list[int]:
    """One version of the clean table for each month with ingested rows, as of the month's end; their row counts."""
    ingested = F.col("ingestion_timestamp")
    starts = raw.select(F.date_format(ingested, "yyyy-MM").alias("month")).distinct().collect()  # a row per month
    counts = []
    for month in sorted(row["month"] for row in starts):
        end = _next_month(dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc))
        rows = Observation(f"{feed.silver_table}-{month}")
        clean = clean_feed(feed, raw.where(ingested < F.lit(end))).observe(rows, F.count(F.lit(1)).alias("rows"))
        store.write(feed.silver_table, clean, created_at=end)
        counts.append(rows.get["rows"])
    return counts


def expire_table_versions(
    spark: SparkSession, source_dir: str, now: dt.datetime = EXPIRE_NOW, keep_days: float = KEEP_DAYS
) -> DataFrame:
    """Build the clean tables month by month, then remove versions superseded over ``keep_days`` before ``now``.

    One row per feed and version with its row count and whether it was removed.  The
    current version stays whatever its age.
    """
    use_utc(spark)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    store = TableStore(spark, f"{store_dir(spark, source_dir)}/monthly-{stamp}")
    report = []
    for feed in FEEDS.values():
        counts = build_monthly_versions(read_bronze(spark, source_dir, feed), feed, store)
        versions = store.history(feed.silver_table)
        removed, _ = store.expire(feed.silver_table, now - dt.timedelta(days=keep_days))
        for number, (version, rows) in enumerate(zip(versions, counts), 1):
            report.append((feed.name, number, version.created_at, version.superseded_at, rows, version.name in removed))
    return spark.createDataFrame(
        report, "feed string, version int, created_at timestamp, superseded_at timestamp, rows bigint, removed boolean"
    )
