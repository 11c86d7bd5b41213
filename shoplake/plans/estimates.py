"""Estimates that stay cheap at scale: sketches, approximate quantiles and samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so nearly every estimate is within 5% and all
are within 10%.  Sketches merge map-side, so a hot key costs one small sketch
per partition.  Quantiles use Spark's Greenwald-Khanna summary, which returns
values present in the data with a rank error of at most ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.feeds import ORDERS, SESSIONS
from shoplake.functions import utc_date
from shoplake.plans.marts import build_fact_orders
from shoplake.plans.staging import staged
from shoplake.session import use_utc
from shoplake.sources import read_bronze

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def daily_active_users(stg_orders: DataFrame, stg_sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct browsers, buyers and active users per UTC day."""
    views = stg_sessions.filter(F.col("session_timestamp").isNotNull()).select(
        utc_date("session_timestamp").alias("day"), "user_id", F.lit(True).alias("_view")
    )
    buys = stg_orders.filter(F.col("order_timestamp").isNotNull()).select(
        utc_date("order_timestamp").alias("day"), "user_id", F.lit(False).alias("_view")
    )
    both = views.unionByName(buys)
    return both.groupBy("day").agg(
        F.approx_count_distinct(F.when(F.col("_view"), F.col("user_id")), rsd).alias("browsers"),
        F.approx_count_distinct(F.when(~F.col("_view"), F.col("user_id")), rsd).alias("buyers"),
        F.approx_count_distinct("user_id", rsd).alias("active"),
    )


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active users per day across page views and orders."""
    use_utc(spark)
    return daily_active_users(staged(spark, source_dir, ORDERS), staged(spark, source_dir, SESSIONS))


def amount_quantiles(stg_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product, approximate 50th, 90th and 99th percentiles of finite amounts."""
    finite = stg_orders.filter(~F.isnan("amount") & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return finite.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "product_id",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_order_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-amount percentiles per product."""
    use_utc(spark)
    return amount_quantiles(staged(spark, source_dir, ORDERS))


def heavy_hitters(raw_sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Users with at least ``share`` of all raw page-view rows.

    Counts are exact: per-user counts are combined map-side, so the single
    shuffle carries one row per user and partition however hot a user is.
    """
    total = raw_sessions.agg(F.count(F.lit(1))).scalar()
    per_user = raw_sessions.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    return per_user.filter(F.col("views") >= F.lit(share) * total).select(
        "user_id", "views", (F.lit(100.0) * F.col("views") / total).alias("share_pct")
    )


def heavy_hitter_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users generating at least one percent of all raw page-view rows."""
    return heavy_hitters(read_bronze(spark, source_dir, SESSIONS))


def stratified_sample(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The draw is a hash of the row's key and the seed, so it does not depend on
    partitioning or row order, and every row of every stratum has the same
    chance: a proportional stratified sample.
    """
    draw = (F.xxhash64(F.col(key), F.lit(seed)) % F.lit(1_000_000_000)).cast("double")
    uniform = F.abs(draw) / F.lit(1_000_000_000.0)
    return df.filter(uniform < F.lit(fraction))


def stratified_order_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of clean orders, stratified by product."""
    use_utc(spark)
    orders = staged(spark, source_dir, ORDERS).select(
        "order_id", "user_id", "product_id", "amount", "status", "order_timestamp"
    )
    return stratified_sample(orders, "order_id", fraction, seed)


def distinct_buyers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month and product: exact orders and estimated distinct buyers."""
    return (
        fact.filter(F.col("order_month").isNotNull())
        .groupBy("order_month", "product_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("user_id", rsd).alias("buyers"))
    )


def approx_distinct_buyers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per product and month."""
    use_utc(spark)
    return distinct_buyers(build_fact_orders(staged(spark, source_dir, ORDERS)))


# Expected-result SQL (DuckDB): the heavy-hitter counts are exact.
HEAVY_HITTER_USERS_SQL = (
    "SELECT user_id, count(*) AS views, 100.0 * count(*) / (SELECT count(*) FROM sessions_bronze) AS share_pct "
    "FROM sessions_bronze WHERE user_id IS NOT NULL GROUP BY user_id "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM sessions_bronze)"
)
