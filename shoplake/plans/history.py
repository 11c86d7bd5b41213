"""Order status over time: the current state of each order and its status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.feeds import ORDERS
from shoplake.functions import parse_event_time
from shoplake.operators.cleaning import is_valid
from shoplake.operators.ranking import group_percentiles
from shoplake.session import store_dir, use_utc
from shoplake.sources import TableStore, read_bronze


def valid_status_messages(raw: DataFrame) -> DataFrame:
    """Raw order rows that pass the clean-table rules one by one (no dedup) and carry a parseable time."""
    return (
        raw.filter(is_valid(ORDERS))
        .withColumn("event_time", parse_event_time("timestamp"))
        .filter(F.col("event_time").isNotNull())
    )


def latest_status(raw: DataFrame) -> DataFrame:
    """One row per order: the status message with the latest event time, and the first status."""
    msgs = valid_status_messages(raw)
    order = F.struct("event_time", "kafka_partition", "kafka_offset")
    current = F.max_by(F.struct("status", "user_id", "product_id", "amount", "event_time"), order)
    return (
        msgs.groupBy("order_id")
        .agg(
            current.alias("_cur"),
            F.count_distinct(F.struct("kafka_partition", "kafka_offset")).alias("messages"),
            F.min_by("status", order).alias("first_status"),
        )
        .select(
            "order_id",
            F.col("_cur.status").alias("status"),
            F.col("_cur.user_id").alias("user_id"),
            F.col("_cur.product_id").alias("product_id"),
            F.col("_cur.amount").alias("amount"),
            F.col("_cur.event_time").alias("status_time"),
            "messages",
            "first_status",
        )
    )


def order_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of each order across all its valid status messages."""
    use_utc(spark)
    return latest_status(read_bronze(spark, source_dir, ORDERS))


def status_periods(raw: DataFrame) -> DataFrame:
    """Slowly changing history: one row per period an order held a status."""
    msgs = valid_status_messages(raw)
    w = Window.partitionBy("order_id").orderBy("event_time", "kafka_partition", "kafka_offset")
    marked = msgs.withColumn("_prev", F.lag("status").over(w)).withColumn(
        "_start", F.col("_prev").isNull() | (F.col("_prev") != F.col("status"))
    )
    numbered = marked.withColumn(
        "version", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    periods = numbered.groupBy("order_id", "version").agg(
        F.first("status").alias("status"), F.min("event_time").alias("valid_from")
    )
    # One row per period of the order: a small window.
    pw = Window.partitionBy("order_id").orderBy("version")
    return periods.select(
        "order_id",
        "status",
        "valid_from",
        F.lead("valid_from").over(pw).alias("valid_to"),
        F.lead("version").over(pw).isNull().alias("is_current"),
        F.col("version").cast("int").alias("version"),
    )


def merge_status_history(store: TableStore, raw: DataFrame, since, name: str = "order_status_history") -> DataFrame:
    """Merge the status periods of orders touched by raw rows ingested after ``since``.

    Periods of a touched order are recomputed from all of its valid messages
    and replace its stored periods, which closes its previous current period
    (or splits a period when a late message lands inside it).  Orders not
    touched keep their stored rows.  The result equals a full rebuild.
    """
    touched = raw.filter(F.col("ingestion_timestamp") > since).select("order_id").distinct()
    fresh = status_periods(raw.join(touched, "order_id", "left_semi"))
    current = store.read(name)
    kept = current.join(touched, "order_id", "left_anti")
    store.write(name, kept.unionByName(fresh))
    return store.read(name)


def order_status_history(
    spark: SparkSession, source_dir: str, cut: str = "2026-06-15T00:00:00Z"
) -> DataFrame:
    """Status history of every order, stored and then merged with the raw rows newer than ``cut``."""
    use_utc(spark)
    raw = read_bronze(spark, source_dir, ORDERS)
    since = F.to_timestamp(F.lit(cut))
    store = TableStore(spark, store_dir(spark, source_dir))
    store.write("order_status_history", status_periods(raw.filter(F.col("ingestion_timestamp") <= since)))
    out = merge_status_history(store, raw, since)
    out.createOrReplaceTempView("order_status_history")
    return out


def fulfilment_times(raw: DataFrame) -> DataFrame:
    """Per order: first message, first placed, delivered and cancelled times, outcome and hours to delivery.

    Hours to delivery run from the order's first valid message to its first
    delivered message, for orders seen before they were delivered.
    """
    msgs = valid_status_messages(raw)

    def first(status: str):
        return F.min(F.when(F.col("status") == status, F.col("event_time")))

    per_order = msgs.groupBy("order_id").agg(
        F.min("event_time").alias("first_seen_at"),
        first("placed").alias("placed_at"),
        first("delivered").alias("delivered_at"),
        first("cancelled").alias("cancelled_at"),
    )
    delivered = F.col("delivered_at").isNotNull()
    hours = (F.unix_micros("delivered_at") - F.unix_micros("first_seen_at")) / F.lit(3_600_000_000)
    return per_order.select(
        "order_id",
        "first_seen_at",
        "placed_at",
        "delivered_at",
        "cancelled_at",
        F.when(delivered, "delivered").when(F.col("cancelled_at").isNotNull(), "cancelled")
        .otherwise("open")
        .alias("outcome"),
        F.when(delivered & (hours > 0), hours).alias("hours_to_deliver"),
    )


def order_fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long orders take from placement to delivery, from their status messages."""
    use_utc(spark)
    return fulfilment_times(read_bronze(spark, source_dir, ORDERS))


def fulfilment_by_product(raw: DataFrame) -> DataFrame:
    """Per product and month first seen: delivered orders and exact median and 90th-percentile hours."""
    times = fulfilment_times(raw).filter(F.col("hours_to_deliver").isNotNull())
    products = (
        valid_status_messages(raw)
        .groupBy("order_id")
        .agg(F.min_by("product_id", F.struct("event_time", "kafka_partition", "kafka_offset")).alias("product_id"))
    )
    timed = times.join(products, "order_id").withColumn("month", F.date_trunc("month", "first_seen_at"))
    percents = {"median_hours": 50, "p90_hours": 90}
    return group_percentiles(timed, ["product_id", "month"], "hours_to_deliver", "order_id", percents, "delivered_orders")


def fulfilment_time_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each product's orders take to be delivered, per month the orders were first seen."""
    use_utc(spark)
    return fulfilment_by_product(read_bronze(spark, source_dir, ORDERS))


# Expected-result SQL (DuckDB) over the raw table views.
def _order_messages_sql() -> str:
    from shoplake.plans.silver import EVENT_TIME_SQL

    allowed = ", ".join(f"'{v}'" for v in ORDERS.allowed_values)
    required = " AND ".join(f"{c} IS NOT NULL" for c, _ in ORDERS.required)
    return (
        f"SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM orders_bronze "
        f"WHERE {required} AND amount > 0 AND status IN ({allowed})) WHERE event_time IS NOT NULL"
    )


ORDER_MESSAGES_SQL = _order_messages_sql()


def _expected_sql() -> str:
    from shoplake.plans.silver import EVENT_TIME_SQL

    allowed = ", ".join(f"'{v}'" for v in ORDERS.allowed_values)
    required = " AND ".join(f"{c} IS NOT NULL" for c, _ in ORDERS.required)
    msgs = (
        f"SELECT *, {EVENT_TIME_SQL} AS event_time FROM orders_bronze "
        f"WHERE {required} AND amount > 0 AND status IN ({allowed})"
    )
    return (
        f"SELECT order_id, "
        f"arg_max(status, (event_time, kafka_partition, kafka_offset)) AS status, "
        f"arg_max(user_id, (event_time, kafka_partition, kafka_offset)) AS user_id, "
        f"arg_max(product_id, (event_time, kafka_partition, kafka_offset)) AS product_id, "
        f"arg_max(amount, (event_time, kafka_partition, kafka_offset)) AS amount, "
        f"max(event_time) AS status_time, "
        f"count(DISTINCT (kafka_partition, kafka_offset)) AS messages, "
        f"arg_min(status, (event_time, kafka_partition, kafka_offset)) AS first_status "
        f"FROM ({msgs}) WHERE event_time IS NOT NULL GROUP BY order_id"
    )


ORDER_LATEST_STATUS_SQL = _expected_sql()


def _history_sql() -> str:
    from shoplake.plans.silver import EVENT_TIME_SQL

    allowed = ", ".join(f"'{v}'" for v in ORDERS.allowed_values)
    required = " AND ".join(f"{c} IS NOT NULL" for c, _ in ORDERS.required)
    msgs = (
        f"SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM orders_bronze "
        f"WHERE {required} AND amount > 0 AND status IN ({allowed})) WHERE event_time IS NOT NULL"
    )
    order = "ORDER BY event_time, kafka_partition, kafka_offset"
    return (
        f"SELECT order_id, status, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to, "
        f"lead(version) OVER (PARTITION BY order_id ORDER BY version) IS NULL AS is_current, "
        f"CAST(version AS INTEGER) AS version FROM ("
        f"SELECT order_id, version, first(status) AS status, min(event_time) AS valid_from FROM ("
        f"SELECT *, sum(CASE WHEN prev IS NULL OR prev <> status THEN 1 ELSE 0 END) OVER (PARTITION BY order_id {order} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM ("
        f"SELECT *, lag(status) OVER (PARTITION BY order_id {order}) AS prev FROM ({msgs}))) GROUP BY 1, 2)"
    )


ORDER_STATUS_HISTORY_SQL = _history_sql()


def _fulfilment_sql() -> str:
    from shoplake.plans.silver import EVENT_TIME_SQL

    allowed = ", ".join(f"'{v}'" for v in ORDERS.allowed_values)
    required = " AND ".join(f"{c} IS NOT NULL" for c, _ in ORDERS.required)
    msgs = (
        f"SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM orders_bronze "
        f"WHERE {required} AND amount > 0 AND status IN ({allowed})) WHERE event_time IS NOT NULL"
    )
    hours = "(epoch_us(delivered_at) - epoch_us(first_seen_at)) / 3600000000"
    return (
        f"SELECT order_id, first_seen_at, placed_at, delivered_at, cancelled_at, "
        f"CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN cancelled_at IS NOT NULL THEN 'cancelled' "
        f"ELSE 'open' END AS outcome, "
        f"CASE WHEN delivered_at IS NOT NULL AND {hours} > 0 "
        f"THEN {hours} END AS hours_to_deliver FROM ("
        f"SELECT order_id, min(event_time) AS first_seen_at, "
        f"min(event_time) FILTER (WHERE status = 'placed') AS placed_at, "
        f"min(event_time) FILTER (WHERE status = 'delivered') AS delivered_at, "
        f"min(event_time) FILTER (WHERE status = 'cancelled') AS cancelled_at FROM ({msgs}) GROUP BY order_id)"
    )


ORDER_FULFILMENT_TIMES_SQL = _fulfilment_sql()


def _fulfilment_by_product_sql() -> str:
    from shoplake.plans.silver import EVENT_TIME_SQL

    allowed = ", ".join(f"'{v}'" for v in ORDERS.allowed_values)
    required = " AND ".join(f"{c} IS NOT NULL" for c, _ in ORDERS.required)
    msgs = (
        f"SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM orders_bronze "
        f"WHERE {required} AND amount > 0 AND status IN ({allowed})) WHERE event_time IS NOT NULL"
    )
    products = (
        f"SELECT order_id, arg_min(product_id, (event_time, kafka_partition, kafka_offset)) AS product_id "
        f"FROM ({msgs}) GROUP BY order_id"
    )
    return (
        f"SELECT p.product_id, date_trunc('month', t.first_seen_at) AS month, count(*) AS delivered_orders, "
        f"quantile_disc(t.hours_to_deliver, 0.5) AS median_hours, quantile_disc(t.hours_to_deliver, 0.9) AS p90_hours "
        f"FROM ({ORDER_FULFILMENT_TIMES_SQL}) t JOIN ({products}) p USING (order_id) "
        f"WHERE t.hours_to_deliver IS NOT NULL GROUP BY 1, 2"
    )


FULFILMENT_TIME_BY_PRODUCT_SQL = _fulfilment_by_product_sql()
