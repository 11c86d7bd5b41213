"""Staging views: the clean tables with the event time named for its feed.

A view stores nothing.  Over a stored clean table it shows that table as it is
when read; built from a source folder it is the clean plan itself, so Spark
prunes and pushes filters through it into the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.feeds import INVENTORY, ORDERS, SESSIONS, Feed
from shoplake.plans.silver import clean_from_source


def stage(feed: Feed, clean: DataFrame) -> DataFrame:
    """Select the clean columns in order, renaming ``timestamp`` to the feed's time name."""
    cols = [
        F.col(c).alias(feed.time_name) if c == "timestamp" else F.col(c)
        for c in feed.payload_columns
    ]
    return clean.select(*cols, "processed_timestamp")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def staged(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """The staging view of ``feed`` built from the raw table in ``source_dir``."""
    return stage(feed, clean_from_source(spark, source_dir, feed))


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return ``stg_orders``: clean orders with ``order_timestamp``."""
    return materialize_view(staged(spark, source_dir, ORDERS), ORDERS.staging_view)


def stg_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return ``stg_sessions``: clean sessions with ``session_timestamp``."""
    return materialize_view(staged(spark, source_dir, SESSIONS), SESSIONS.staging_view)


def stg_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return ``stg_inventory``: clean movements with ``inventory_timestamp``."""
    return materialize_view(staged(spark, source_dir, INVENTORY), INVENTORY.staging_view)
