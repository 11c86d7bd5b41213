"""Bring back records that cleaning drops although a usable copy exists.

Cleaning keeps one raw row per record and only then checks it, so a record is lost if
that row is invalid, even where another copy is fine or only letter case or white space
of its status, device or action is off.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.feeds import FEEDS, Feed
from shoplake.operators.cleaning import is_valid, rejection_reason, survivor_order
from shoplake.plans.silver import (
    INVENTORY_REJECTS_SQL,
    ORDERS_REJECTS_SQL,
    SESSIONS_REJECTS_SQL,
    clean_feed,
    survivor_order_sql,
)
from shoplake.session import store_dir, use_utc
from shoplake.sources import TableStore, read_bronze

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tidied(text: Column) -> Column:
    """Text without white space and zero-width spaces at its ends, in small ASCII letters."""
    return F.translate(F.regexp_replace(text, r"(?U)^[\s\u200B]+|[\s\u200B]+\z", ""), CAPITALS, CAPITALS.lower())


def recoverable(raw: DataFrame, feed: Feed) -> DataFrame:
    """Per lost record with a usable row: that row as a raw row, its text as ``found`` and why the record was lost.

    One pass finds both the row that cleaning kept and the first usable one, so each
    record sends at most one row per task to the shuffle.
    """
    order = survivor_order(feed)
    found = F.col(feed.allowed_column)
    usable = raw.withColumn("_found", found).withColumn(feed.allowed_column, tidied(found))
    both = usable.select(
        "*", F.struct(*[F.col("_found").alias(c) if c == feed.allowed_column else F.col(c) for c in order]).alias("_kept"),
        F.when(is_valid(feed), F.struct(*order, F.col("_found").alias("found"))).alias("_usable"),
    )
    best = both.where(F.col(feed.key).isNotNull()).groupBy(feed.key).agg(F.min("_kept").alias("_kept"), F.min("_usable").alias("_usable"))
    reasons = best.where("_usable is not null").select("_kept.*", "_usable").withColumn("reason", rejection_reason(feed))
    return reasons.where("reason is not null").select("_usable.*", "reason").select(*feed.raw_columns, "found", "reason")


def recover_lost_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the recovered rows of each feed as clean rows, beside the clean tables, and report them."""
    use_utc(spark)
    store = TableStore(spark, store_dir(spark, source_dir))
    reports = []
    for feed in FEEDS.values():
        lost = store.save_and_register(f"recoverable_{feed.name}", recoverable(read_bronze(spark, source_dir, feed), feed))
        store.save_and_register(f"recovered_{feed.name}", clean_feed(feed, lost.select(*feed.raw_columns)))
        reports.append(
            lost.select(
                F.lit(feed.name).alias("feed"), F.col(feed.key).alias("record_id"), "reason", "kafka_partition", "kafka_offset",
                "found", F.col(feed.allowed_column).alias("used"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _recovery_sql(feed: Feed) -> str:
    ends = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    used = f"translate(regexp_replace({feed.allowed_column}, '^{ends}|{ends}$', '', 'g'), '{CAPITALS}', '{CAPITALS.lower()}')"
    allowed = ", ".join(f"'{v}'" for v in feed.allowed_values)
    fit = " AND ".join(f"{c} IS NOT NULL" for c, _ in feed.required) + f" AND {feed.positive} > 0"
    order = survivor_order_sql(feed)
    return (
        f"SELECT '{feed.name}' AS feed, u.{feed.key} AS record_id, r.reason, u.kafka_partition, u.kafka_offset, "
        f"u.{feed.allowed_column} AS found, u.used FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {feed.key} ORDER BY {order}) AS n FROM ("
        f"SELECT *, {used} AS used FROM {feed.bronze_table}) WHERE {fit} AND used IN ({allowed})) u "
        f"JOIN ({REJECTS_SQL[feed.name]}) r ON r.{feed.key} = u.{feed.key} AND r.reason <> 'duplicate' WHERE u.n = 1"
    )


# Expected-result SQL (DuckDB) over the raw table views.
REJECTS_SQL = {"orders": ORDERS_REJECTS_SQL, "sessions": SESSIONS_REJECTS_SQL, "inventory": INVENTORY_REJECTS_SQL}
RECOVER_LOST_RECORDS_SQL = " UNION ALL ".join(map(_recovery_sql, FEEDS.values()))
