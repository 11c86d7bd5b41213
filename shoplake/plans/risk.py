"""What was known about a user when an order came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.feeds import ORDERS, SESSIONS
from shoplake.functions import CENTS_TYPE, as_double, cents
from shoplake.operators.running import totals_before
from shoplake.plans.history import ORDER_MESSAGES_SQL, valid_status_messages
from shoplake.plans.marts import STG_SESSIONS_SQL, _money_sql
from shoplake.plans.staging import staged
from shoplake.session import use_utc
from shoplake.sources import read_bronze

VIEW_DAYS = 7


def first_messages(raw_orders: DataFrame) -> DataFrame:
    """Per order: user, amount and time of its first valid message, and the time of its first cancellation."""
    first = F.min_by(F.struct("user_id", "amount"), F.struct("event_time", "kafka_partition", "kafka_offset"))
    return (
        valid_status_messages(raw_orders)
        .groupBy("order_id")
        .agg(
            first.alias("first"),
            F.min("event_time").alias("order_time"),
            F.min(F.when(F.col("status") == "cancelled", F.col("event_time"))).alias("cancelled_at"),
        )
        .select("order_id", "first.*", "order_time", "cancelled_at")
    )


def user_history(raw_orders: DataFrame, views: DataFrame, view_days: int = VIEW_DAYS) -> DataFrame:
    """Each order with its user's earlier orders, cancellations, spending and recent page views.

    Only what happened strictly before the order counts: a cancellation that came later
    was not known yet.  Recent views are all views up to the order less those up to the
    begin of the period, so every order asks for totals at two moments.
    """
    orders = first_messages(raw_orders)
    one = F.lit(1).cast("long")
    events = (
        orders.select("user_id", F.col("order_time").alias("at"), one.alias("orders"), cents("amount").alias("spent"), F.col("order_time").alias("last_order"))
        .unionByName(orders.where("cancelled_at is not null").select("user_id", F.col("cancelled_at").alias("at"), one.alias("cancelled")), True)
        .unionByName(views.where("session_timestamp is not null").select("user_id", F.col("session_timestamp").alias("at"), one.alias("views")), True)
    )
    begin = F.col("order_time") - F.make_dt_interval(F.lit(view_days))
    moments = F.explode(F.array(F.col("order_time"), begin)).alias("at")
    totals = totals_before(
        orders.select("user_id", moments, "order_id"), events, "user_id", "at", ["orders", "cancelled", "spent", "views"], ["last_order"]
    )
    # Totals only grow, so an order's greatest are those at its own time.
    known = totals.groupBy("order_id").agg(
        *[F.max(c).alias(c) for c in ("orders", "cancelled", "spent", "last_order")], (F.max("views") - F.min("views")).alias("recent_views")
    )
    since = F.floor((F.unix_micros("order_time") - F.unix_micros("last_order")) / 1_000_000).cast("long")
    return orders.join(known, "order_id").select(
        "order_id",
        "user_id",
        "order_time",
        "amount",
        F.col("orders").alias("earlier_orders"),
        F.col("cancelled").alias("earlier_cancelled"),
        as_double(F.col("spent").cast(CENTS_TYPE)).alias("earlier_spent"),
        since.alias("seconds_since_order"),
        F.col("recent_views").alias(f"views_{view_days}d"),
    )


def order_user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each order, what was known about its user at that moment."""
    use_utc(spark)
    return user_history(read_bronze(spark, source_dir, ORDERS), staged(spark, source_dir, SESSIONS))


# Expected-result SQL (DuckDB) over the raw table views.
ORDER_USER_HISTORY_SQL = f"""
WITH o AS (
  SELECT order_id, arg_min(user_id, (event_time, kafka_partition, kafka_offset)) AS user_id,
    min(event_time) AS order_time, arg_min(amount, (event_time, kafka_partition, kafka_offset)) AS amount,
    min(event_time) FILTER (WHERE status = 'cancelled') AS cancelled_at
  FROM ({ORDER_MESSAGES_SQL}) GROUP BY order_id),
v AS (SELECT user_id, session_timestamp AS at FROM ({STG_SESSIONS_SQL}) WHERE session_timestamp IS NOT NULL),
earlier AS (
  SELECT o.order_id, count(e.order_id) AS orders, count(e.order_id) FILTER (WHERE e.cancelled_at < o.order_time) AS cancelled,
    coalesce(CAST(sum({_money_sql('e.amount')}) AS DOUBLE), 0.0) AS spent,
    max(e.order_time) AS last_order
  FROM o LEFT JOIN o e ON e.user_id = o.user_id AND e.order_time < o.order_time GROUP BY o.order_id),
viewed AS (
  SELECT o.order_id, count(v.at) AS views
  FROM o LEFT JOIN v ON v.user_id = o.user_id AND v.at < o.order_time AND v.at >= o.order_time - INTERVAL {VIEW_DAYS} DAY GROUP BY o.order_id)
SELECT order_id, user_id, order_time, amount, orders AS earlier_orders, cancelled AS earlier_cancelled, spent AS earlier_spent,
  (epoch_us(order_time) - epoch_us(last_order)) // 1000000 AS seconds_since_order, views AS views_{VIEW_DAYS}d
FROM o JOIN earlier USING (order_id) JOIN viewed USING (order_id)
"""
