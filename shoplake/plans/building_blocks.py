"""Single-operator jobs: each applies one building block to the whole raw or clean tables.

They expose the operators the larger jobs are made of (scans, projections,
filters, dedup, grouped aggregates, the mode, event-time parsing, table
reports), so each can be run and checked on its own against real data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.feeds import FEEDS, LINEAGE_COLUMNS, ORDERS, SESSIONS
from shoplake.functions import (
    as_double,
    event_time_has_zone,
    money_count,
    money_mean,
    money_sum,
    parse_event_time,
    percent,
    rounded_ratio,
)
from shoplake.operators.cleaning import (
    dedup_by_position,
    filter_allowed,
    filter_positive,
    filter_required,
)
from shoplake.plans.marts import session_totals_by_user
from shoplake.plans.silver import clean_feed, table_summary
from shoplake.plans.staging import staged
from shoplake.session import use_utc
from shoplake.sources import read_bronze, read_topic, table_path, table_scan
from shoplake.streaming.ingest import decode_envelopes


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def scan_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current contents of the raw orders table, read by path and format."""
    return table_scan(spark, table_path(source_dir, ORDERS.bronze_table), "parquet")


def flatten_orders_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order messages decoded and flattened to the six payload columns."""
    return decode_envelopes(read_topic(spark, source_dir, ORDERS), ORDERS).select(*ORDERS.payload_columns)


def orders_topic_with_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded order messages with their source partition and offset."""
    return decode_envelopes(read_topic(spark, source_dir, ORDERS), ORDERS)


def raw_orders_without_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw orders with the position and ingestion columns dropped."""
    return read_bronze(spark, source_dir, ORDERS).drop(*LINEAGE_COLUMNS)


def orders_with_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders whose required fields are all present (empty strings pass)."""
    return filter_required(read_bronze(spark, source_dir, ORDERS), [c for c, _ in ORDERS.required])


def orders_with_positive_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders with an amount above zero (NaN counts as above)."""
    return filter_positive(read_bronze(spark, source_dir, ORDERS), ORDERS.positive)


def orders_with_allowed_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders whose status is exactly one of the allowed statuses."""
    return filter_allowed(read_bronze(spark, source_dir, ORDERS), "status", ORDERS.allowed_values)


def first_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw row per order id (null ids as one group): the least source position, unvalidated."""
    return dedup_by_position(read_bronze(spark, source_dir, ORDERS), ORDERS)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the raw tables and topics."""
    frames = []
    for f in FEEDS.values():
        for name, df in ((f.bronze_table, read_bronze(spark, source_dir, f)), (f.topic_table, read_topic(spark, source_dir, f))):
            frames.append(df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")))
    return _union(frames)


def _clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return staged(spark, source_dir, ORDERS)


def orders_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders counted per product."""
    return _clean_orders(spark, source_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def revenue_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact revenue per product in cents, as a double."""
    return _clean_orders(spark, source_dir).groupBy("product_id").agg(
        as_double(money_sum("amount")).alias("revenue")
    )


def mean_order_value_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean order value per product, rounded half-up to cents."""
    agg = _clean_orders(spark, source_dir).groupBy("product_id").agg(
        money_sum("amount").alias("_sum"), money_count("amount").alias("_n")
    )
    return agg.select("product_id", money_mean("_sum", "_n").alias("avg_order_value"))


def status_counts_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered and cancelled clean orders per product."""
    return _clean_orders(spark, source_dir).groupBy("product_id").agg(
        F.count_if(F.col("status") == "delivered").alias("delivered_count"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_count"),
    )


def cancellation_rate_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled clean orders as a percentage of the product's orders, rounded half-up."""
    agg = _clean_orders(spark, source_dir).groupBy("product_id").agg(
        F.count_if(F.col("status") == "cancelled").alias("_c"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select("product_id", percent("_c", "_n").alias("cancellation_rate_pct"))


def session_mode_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: sessions, mean duration and the most used device (ties to the smallest value)."""
    use_utc(spark)
    totals = session_totals_by_user(staged(spark, source_dir, SESSIONS))
    return totals.select(
        "user_id",
        F.col("_sessions").alias("sessions"),
        rounded_ratio("_duration", "_sessions").alias("avg_session_duration"),
        "most_used_device",
    )


def order_event_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw order's event-time text with its parsed UTC value and whether it carried a zone."""
    use_utc(spark)
    raw = read_bronze(spark, source_dir, ORDERS)
    ts = parse_event_time("timestamp")
    return raw.select(
        "kafka_partition",
        "kafka_offset",
        "timestamp",
        ts.alias("event_time"),
        (ts.isNotNull() & event_time_has_zone("timestamp")).alias("has_zone"),
    )


def table_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column count and column list of every raw table and every clean table."""
    use_utc(spark)
    frames = []
    for f in FEEDS.values():
        raw = read_bronze(spark, source_dir, f)
        frames.append(table_summary(raw, f.bronze_table))
        frames.append(table_summary(clean_feed(f, raw), f.silver_table))
    return _union(frames)


# Expected-result SQL (DuckDB) over the raw table views.
def _expected_sql() -> dict[str, str]:
    from shoplake.plans.marts import STG_ORDERS_SQL, _mean_sql, _money_sql, _pct_sql
    from shoplake.plans.silver import EVENT_TIME_SQL, survivor_order_sql

    stg = f"({STG_ORDERS_SQL})"
    money = _money_sql("amount")
    required = " AND ".join(f"{c} IS NOT NULL" for c, _ in ORDERS.required)
    allowed = ", ".join(f"'{v}'" for v in ORDERS.allowed_values)
    counts = " UNION ALL ".join(
        f"SELECT '{t}' AS \"table\", count(*) AS rows FROM {t}"
        for f in FEEDS.values()
        for t in (f.bronze_table, f.topic_table)
    )
    zone = r"regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$')"
    return {
        "scan": "SELECT * FROM orders_bronze",
        "drop_lineage": "SELECT order_id, user_id, product_id, amount, status, timestamp FROM orders_bronze",
        "required": f"SELECT * FROM orders_bronze WHERE {required}",
        "positive": "SELECT * FROM orders_bronze WHERE amount > 0",
        "allowed": f"SELECT * FROM orders_bronze WHERE status IN ({allowed})",
        "dedup": (
            f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id "
            f"ORDER BY {survivor_order_sql(ORDERS)}) AS rn FROM orders_bronze) WHERE rn = 1"
        ),
        "row_count": counts,
        "group_count": f"SELECT product_id, count(*) AS orders FROM {stg} GROUP BY 1",
        "group_sum": f"SELECT product_id, CAST(coalesce(sum({money}), 0) AS DOUBLE) AS revenue FROM {stg} GROUP BY 1",
        "group_avg": (
            f"SELECT product_id, {_mean_sql('s', 'n')} AS avg_order_value FROM ("
            f"SELECT product_id, coalesce(sum({money}), 0) AS s, count({money}) AS n FROM {stg} GROUP BY 1)"
        ),
        "conditional_count": (
            f"SELECT product_id, count_if(status = 'delivered') AS delivered_count, "
            f"count_if(status = 'cancelled') AS cancelled_count FROM {stg} GROUP BY 1"
        ),
        "conditional_rate": (
            f"SELECT product_id, {_pct_sql('c', 'n')} AS cancellation_rate_pct FROM ("
            f"SELECT product_id, count_if(status = 'cancelled') AS c, count(*) AS n FROM {stg} GROUP BY 1)"
        ),
        "event_times": (
            f"SELECT kafka_partition, kafka_offset, timestamp, t AS event_time, "
            f"coalesce(t IS NOT NULL AND {zone}, false) AS has_zone "
            f"FROM (SELECT *, {EVENT_TIME_SQL} AS t FROM orders_bronze)"
        ),
    }


_EXPECTED = _expected_sql()
SCAN_RAW_ORDERS_SQL = _EXPECTED["scan"]
RAW_ORDERS_WITHOUT_LINEAGE_SQL = _EXPECTED["drop_lineage"]
ORDERS_WITH_REQUIRED_FIELDS_SQL = _EXPECTED["required"]
ORDERS_WITH_POSITIVE_AMOUNT_SQL = _EXPECTED["positive"]
ORDERS_WITH_ALLOWED_STATUS_SQL = _EXPECTED["allowed"]
FIRST_ORDER_ROWS_SQL = _EXPECTED["dedup"]
TABLE_ROW_COUNTS_SQL = _EXPECTED["row_count"]
ORDERS_PER_PRODUCT_SQL = _EXPECTED["group_count"]
REVENUE_PER_PRODUCT_SQL = _EXPECTED["group_sum"]
MEAN_ORDER_VALUE_PER_PRODUCT_SQL = _EXPECTED["group_avg"]
STATUS_COUNTS_PER_PRODUCT_SQL = _EXPECTED["conditional_count"]
CANCELLATION_RATE_PER_PRODUCT_SQL = _EXPECTED["conditional_rate"]
ORDER_EVENT_TIMES_SQL = _EXPECTED["event_times"]
