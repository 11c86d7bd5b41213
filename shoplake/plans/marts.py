"""Marts: the order fact table and the product and user aggregates.

Money follows :mod:`shoplake.functions.money`: cents rounded half-up per
amount, exact sums, half-up rounded means and rates.  Both sides of the user
mart are aggregated per user before they are joined, so rows never multiply and
the join reuses the shuffles of the two aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.feeds import ORDERS, SESSIONS
from shoplake.functions import (
    as_double,
    day_of_week,
    hour_of_day,
    money_count,
    money_mean,
    money_sum,
    percent,
    rounded_ratio,
    start_of_day,
    start_of_month,
    status_flag,
)
from shoplake.plans.silver import CLEAN_INVENTORY_SQL, CLEAN_ORDERS_SQL, CLEAN_SESSIONS_SQL
from shoplake.plans.staging import staged
from shoplake.session import store_dir, use_utc
from shoplake.sources import TableStore


def build_fact_orders(stg_orders: DataFrame) -> DataFrame:
    """One row per clean order with calendar parts and completed/cancelled flags."""
    ts = F.col("order_timestamp")
    return stg_orders.select(
        "order_id",
        "user_id",
        "product_id",
        "amount",
        "status",
        "order_timestamp",
        start_of_day(ts).alias("order_date"),
        start_of_month(ts).alias("order_month"),
        hour_of_day(ts).alias("order_hour"),
        day_of_week(ts).alias("order_day_of_week"),
        status_flag("status", "delivered").alias("is_completed"),
        status_flag("status", "cancelled").alias("is_cancelled"),
    )


def build_dim_products(stg_orders: DataFrame) -> DataFrame:
    """Per product: orders, revenue, mean order value, delivered/cancelled counts and rate."""
    agg = stg_orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("amount").alias("_revenue"),
        money_count("amount").alias("_priced"),
        F.count_if(F.col("status") == "delivered").alias("delivered_count"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_count"),
    )
    return agg.select(
        "product_id",
        "total_orders",
        as_double("_revenue").alias("total_revenue"),
        money_mean("_revenue", "_priced").alias("avg_order_value"),
        "delivered_count",
        "cancelled_count",
        percent("cancelled_count", "total_orders").alias("cancellation_rate_pct"),
    )


def order_totals_by_user(stg_orders: DataFrame) -> DataFrame:
    """Per user: order count, exact spend and the count of priced orders."""
    return stg_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        money_sum("amount").alias("_spent"),
        money_count("amount").alias("_priced"),
    )


def session_totals_by_user(stg_sessions: DataFrame) -> DataFrame:
    """Per user: session count, summed duration and the most used device (ties to the smallest)."""
    return stg_sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.sum("duration_seconds").alias("_duration"),
        F.mode("device", True).alias("most_used_device"),
    )


def build_dim_users(stg_orders: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Per user found in orders or sessions: order, spend and browsing figures."""
    joined = order_totals_by_user(stg_orders).join(
        session_totals_by_user(stg_sessions), "user_id", "full"
    )
    return joined.select(
        "user_id",
        F.coalesce("_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(as_double("_spent"), F.lit(0.0)).alias("total_spent"),
        money_mean("_spent", "_priced").alias("avg_order_value"),
        F.coalesce("_sessions", F.lit(0)).cast("long").alias("total_sessions"),
        rounded_ratio("_duration", "_sessions").alias("avg_session_duration"),
        "most_used_device",
    )


def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore(spark, store_dir(spark, source_dir))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store ``fact_orders`` from the raw orders in ``source_dir``."""
    use_utc(spark)
    df = build_fact_orders(staged(spark, source_dir, ORDERS))
    return _store(spark, source_dir).save_and_register("fact_orders", df)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store ``dim_products`` from the raw orders in ``source_dir``."""
    use_utc(spark)
    df = build_dim_products(staged(spark, source_dir, ORDERS))
    return _store(spark, source_dir).save_and_register("dim_products", df)


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store ``dim_users`` from the raw orders and sessions in ``source_dir``."""
    use_utc(spark)
    df = build_dim_users(staged(spark, source_dir, ORDERS), staged(spark, source_dir, SESSIONS))
    return _store(spark, source_dir).save_and_register("dim_users", df)


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the three marts and report rows, orders and sessions per mart.

    The clean orders are stored first and all three marts read that one table,
    so they agree on the order count by construction.
    """
    use_utc(spark)
    store = _store(spark, source_dir)
    orders = store.save_and_register("stg_orders_snapshot", staged(spark, source_dir, ORDERS))
    sessions = staged(spark, source_dir, SESSIONS)
    fact = store.save_and_register("fact_orders", build_fact_orders(orders))
    products = store.save_and_register("dim_products", build_dim_products(orders))
    users = store.save_and_register("dim_users", build_dim_users(orders, sessions))
    null_long = F.lit(None).cast("long")
    rows = [
        fact.agg(F.lit("fact_orders").alias("mart"), F.count(F.lit(1)).alias("rows"),
                 F.count(F.lit(1)).alias("orders"), null_long.alias("sessions")),
        products.agg(F.lit("dim_products").alias("mart"), F.count(F.lit(1)).alias("rows"),
                     F.sum("total_orders").cast("long").alias("orders"), null_long.alias("sessions")),
        users.agg(F.lit("dim_users").alias("mart"), F.count(F.lit(1)).alias("rows"),
                  F.sum("total_orders").cast("long").alias("orders"),
                  F.sum("total_sessions").cast("long").alias("sessions")),
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


# Expected-result SQL (DuckDB) for the marts over the raw table views.
def _stg_sql(clean_sql: str, time_name: str) -> str:
    return f"SELECT * RENAME (timestamp AS {time_name}) FROM ({clean_sql})"


def _money_sql(col: str) -> str:
    return f"try_cast(CAST({col} AS VARCHAR) AS DECIMAL(28,2))"


def _mean_sql(cents_sum: str, count: str) -> str:
    return (
        f"CASE WHEN {count} > 0 THEN ((2 * CAST({cents_sum} * 100 AS HUGEINT) + {count}) "
        f"// (2 * {count})) / 100.0 END"
    )


def _pct_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN ((2 * 10000 * CAST({part} AS HUGEINT) + {whole}) // (2 * {whole})) / 100.0 END"


def _ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN ((2 * 100 * CAST({num} AS HUGEINT) + {den}) // (2 * {den})) / 100.0 END"


STG_ORDERS_SQL = _stg_sql(CLEAN_ORDERS_SQL, "order_timestamp")
STG_SESSIONS_SQL = _stg_sql(CLEAN_SESSIONS_SQL, "session_timestamp")
STG_INVENTORY_SQL = _stg_sql(CLEAN_INVENTORY_SQL, "inventory_timestamp")

FACT_ORDERS_SQL = f"""
SELECT order_id, user_id, product_id, amount, status, order_timestamp,
  date_trunc('day', order_timestamp) AS order_date,
  date_trunc('month', order_timestamp) AS order_month,
  CAST(hour(order_timestamp) AS BIGINT) AS order_hour,
  CAST(dayofweek(order_timestamp) AS BIGINT) AS order_day_of_week,
  coalesce(status = 'delivered', false) AS is_completed,
  coalesce(status = 'cancelled', false) AS is_cancelled
FROM ({STG_ORDERS_SQL})
"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id, total_orders, CAST(revenue AS DOUBLE) AS total_revenue,
  {_mean_sql('revenue', 'priced')} AS avg_order_value,
  delivered_count, cancelled_count,
  {_pct_sql('cancelled_count', 'total_orders')} AS cancellation_rate_pct
FROM (
  SELECT product_id, count(*) AS total_orders,
    coalesce(sum({_money_sql('amount')}), 0) AS revenue,
    count({_money_sql('amount')}) AS priced,
    count_if(status = 'delivered') AS delivered_count,
    count_if(status = 'cancelled') AS cancelled_count
  FROM ({STG_ORDERS_SQL}) GROUP BY product_id
)
"""

DIM_USERS_SQL = f"""
WITH o AS (
  SELECT user_id, count(*) AS orders, coalesce(sum({_money_sql('amount')}), 0) AS spent,
    count({_money_sql('amount')}) AS priced
  FROM ({STG_ORDERS_SQL}) GROUP BY user_id
), dev AS (
  SELECT user_id, device, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device) AS r
  FROM ({STG_SESSIONS_SQL}) GROUP BY user_id, device
), s AS (
  SELECT user_id, count(*) AS sessions, sum(duration_seconds) AS duration
  FROM ({STG_SESSIONS_SQL}) GROUP BY user_id
)
SELECT coalesce(o.user_id, s.user_id) AS user_id,
  coalesce(o.orders, 0) AS total_orders,
  coalesce(CAST(o.spent AS DOUBLE), 0.0) AS total_spent,
  {_mean_sql('o.spent', 'o.priced')} AS avg_order_value,
  coalesce(s.sessions, 0) AS total_sessions,
  {_ratio_sql('s.duration', 's.sessions')} AS avg_session_duration,
  dev.device AS most_used_device
FROM o FULL OUTER JOIN s ON o.user_id = s.user_id
LEFT JOIN dev ON dev.user_id = s.user_id AND dev.r = 1
"""

BUILD_MARTS_SQL = f"""
SELECT 'fact_orders' AS mart, count(*) AS rows, count(*) AS orders, CAST(NULL AS BIGINT) AS sessions FROM ({FACT_ORDERS_SQL})
UNION ALL
SELECT 'dim_products', count(*), CAST(sum(total_orders) AS BIGINT), CAST(NULL AS BIGINT) FROM ({DIM_PRODUCTS_SQL})
UNION ALL
SELECT 'dim_users', count(*), CAST(sum(total_orders) AS BIGINT), CAST(sum(total_sessions) AS BIGINT) FROM ({DIM_USERS_SQL})
"""
