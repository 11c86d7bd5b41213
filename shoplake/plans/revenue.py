"""Revenue and customer analytics over the order fact table.

All money figures use the exact cents rules of :mod:`shoplake.functions.money`.
Aggregates are computed first and every window runs over aggregated rows
(days per product, products per month), never over raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.feeds import ORDERS, SESSIONS
from shoplake.functions import CENTS_TYPE, as_double, cents, money_count, money_mean, money_share, money_sum, percent
from shoplake.operators.ranking import global_position, position_score
from shoplake.plans.marts import build_dim_users, build_fact_orders
from shoplake.plans.staging import staged
from shoplake.session import use_utc


def fact_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """``fact_orders`` built lazily from the raw orders in ``source_dir``."""
    use_utc(spark)
    return build_fact_orders(staged(spark, source_dir, ORDERS))


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Per UTC day and product: orders, revenue, delivered revenue and cancellations."""
    delivered = F.when(F.col("status") == "delivered", F.col("amount"))
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_date"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum("amount").alias("_revenue"),
            money_sum(delivered).alias("_delivered"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        )
        .select(
            "order_date",
            "product_id",
            "orders",
            as_double("_revenue").alias("revenue"),
            as_double("_delivered").alias("delivered_revenue"),
            "cancelled",
        )
    )


def daily_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders and revenue per product."""
    return daily_revenue(fact_from_source(spark, source_dir))


def rolling_revenue(fact: DataFrame, days: int = 7) -> DataFrame:
    """Per product and calendar day (gaps filled), revenue and orders of the day and trailing window."""
    per_day = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy("product_id", F.to_date("order_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("_revenue"))
    )
    span = per_day.groupBy("product_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = span.select(
        "product_id", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    filled = calendar.join(per_day, ["product_id", "day"], "left").select(
        "product_id",
        "day",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("_revenue", F.lit(0).cast(CENTS_TYPE)).alias("_revenue"),
    )
    # Days are dense after filling, so the trailing window is a row window.
    w = Window.partitionBy("product_id").orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.select(
        "product_id",
        "day",
        "orders",
        as_double("_revenue").alias("revenue"),
        F.sum("orders").over(w).cast("long").alias(f"orders_{days}d"),
        as_double(F.sum("_revenue").over(w)).alias(f"revenue_{days}d"),
    )


def product_revenue_rolling_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and day, revenue of the day and of the trailing seven days."""
    return rolling_revenue(fact_from_source(spark, source_dir), 7)


def hour_weekday_profile(fact: DataFrame) -> DataFrame:
    """Order volume and value by weekday (Sunday 0) and hour of day."""
    timed = fact.filter(F.col("order_timestamp").isNotNull())
    total = timed.agg(F.count(F.lit(1))).scalar()
    return (
        timed.groupBy("order_day_of_week", "order_hour")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum("amount").alias("_revenue"),
            money_count("amount").alias("_priced"),
        )
        .select(
            "order_day_of_week",
            "order_hour",
            "orders",
            as_double("_revenue").alias("revenue"),
            money_mean("_revenue", "_priced").alias("avg_order_value"),
            percent("orders", total).alias("share_pct"),
        )
    )


def order_hour_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """When customers buy: orders and revenue by weekday and hour."""
    return hour_weekday_profile(fact_from_source(spark, source_dir))


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Monthly orders, distinct buyers, revenue, mean order value, cancellation rate, completions."""
    cancelled = F.count_if(F.col("status") == "cancelled")
    return (
        fact.filter(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
            money_sum("amount").alias("_revenue"),
            money_count("amount").alias("_priced"),
            cancelled.alias("_cancelled"),
            F.count_if(F.col("status") == "delivered").alias("completed"),
        )
        .select(
            "order_month",
            "orders",
            "buyers",
            as_double("_revenue").alias("revenue"),
            money_mean("_revenue", "_priced").alias("avg_order_value"),
            percent("_cancelled", "orders").alias("cancellation_rate_pct"),
            "completed",
        )
    )


def monthly_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly headline figures of the order business."""
    return monthly_summary(fact_from_source(spark, source_dir))


def top_products_by_month(fact: DataFrame, n: int = 10) -> DataFrame:
    """Per month, the ``n`` products with the highest revenue (ties by product id)."""
    per_product = (
        fact.filter(F.col("order_month").isNotNull())
        .groupBy("order_month", "product_id")
        .agg(money_sum("amount").alias("_revenue"), F.count(F.lit(1)).alias("orders"))
    )
    month = Window.partitionBy("order_month")
    ranked = per_product.withColumn(
        "rank",
        F.row_number().over(month.orderBy(F.desc("_revenue"), F.asc("product_id"))).cast("int"),
    ).withColumn("_month_revenue", F.sum("_revenue").over(month))
    return ranked.filter(F.col("rank") <= n).select(
        "order_month",
        "rank",
        "product_id",
        as_double("_revenue").alias("revenue"),
        "orders",
        money_share("_revenue", "_month_revenue").alias("revenue_share_pct"),
    )


def monthly_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the ten products with the highest revenue, ranked."""
    return top_products_by_month(fact_from_source(spark, source_dir), 10)


def top_users_by_spend(dim_users: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the highest spend, ranked (ties by user id)."""
    order = [F.desc("total_spent"), F.asc("user_id")]
    top = dim_users.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "total_spent",
        "total_orders",
        "avg_order_value",
        "total_sessions",
    )


def top_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred users with the highest total spend, with order and session activity."""
    use_utc(spark)
    users = build_dim_users(staged(spark, source_dir, ORDERS), staged(spark, source_dir, SESSIONS))
    return top_users_by_spend(users, 100)


def rfm_scores(fact: DataFrame, as_of: str = "2026-07-01T00:00:00Z") -> DataFrame:
    """Recency, frequency and money per buyer, each scored 1 to 5 by position among all buyers."""
    cutoff = F.to_timestamp(F.lit(as_of))
    buyers = (
        fact.filter(F.col("order_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("order_timestamp").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum("amount").alias("_monetary"),
        )
        .withColumn(
            "recency_days",
            F.floor((F.unix_micros(cutoff) - F.unix_micros("_last")) / F.lit(86_400_000_000)).cast("long"),
        )
    )
    n = buyers.agg(F.count(F.lit(1))).scalar()
    scored = global_position(buyers, [F.desc("recency_days"), F.asc("user_id")], "_r")
    scored = global_position(scored, [F.asc("frequency"), F.asc("user_id")], "_f")
    scored = global_position(scored, [F.asc("_monetary"), F.asc("user_id")], "_m")
    return scored.select(
        "user_id",
        "recency_days",
        "frequency",
        as_double("_monetary").alias("monetary"),
        position_score(F.col("_r"), n).alias("r_score"),
        position_score(F.col("_f"), n).alias("f_score"),
        position_score(F.col("_m"), n).alias("m_score"),
    ).withColumn("rfm", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


def user_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores of every buyer as of 2026-07-01."""
    return rfm_scores(fact_from_source(spark, source_dir))


def buyer_months(fact: DataFrame) -> DataFrame:
    """Distinct (user, order month) pairs with the user's order count that month."""
    return (
        fact.filter(F.col("order_month").isNotNull())
        .groupBy("user_id", "order_month")
        .agg(F.count(F.lit(1)).alias("month_orders"))
    )


def cohorts(fact: DataFrame) -> DataFrame:
    """Buyers by first order month and how many order again in later months."""
    months = buyer_months(fact)
    first = months.groupBy("user_id").agg(F.min("order_month").alias("cohort_month"))
    activity = months.join(first, "user_id").withColumn(
        "months_since",
        (
            (F.year("order_month") - F.year("cohort_month")) * 12
            + F.month("order_month")
            - F.month("cohort_month")
        ).cast("int"),
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = activity.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        percent("active_users", "cohort_size").alias("retention_pct"),
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly buyer cohorts and their retention in later months."""
    return cohorts(fact_from_source(spark, source_dir))


def returning_buyers(fact: DataFrame) -> DataFrame:
    """Per month: buyers, returning buyers, first-time buyers and buyers with several orders."""
    months = buyer_months(fact)
    first = months.groupBy("user_id").agg(F.min("order_month").alias("_first"))
    return (
        months.join(first, "user_id")
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("order_month") > F.col("_first")).alias("returning"),
            F.count_if(F.col("month_orders") >= 2).alias("multi_order"),
        )
        .select(
            "order_month",
            "buyers",
            "returning",
            (F.col("buyers") - F.col("returning")).alias("new_buyers"),
            "multi_order",
            percent("returning", "buyers").alias("returning_pct"),
        )
    )


def returning_buyers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, returning versus first-time buyers."""
    return returning_buyers(fact_from_source(spark, source_dir))


# Order value bands: (label, lower bound inclusive) in ascending order; the
# last band is open-ended.
VALUE_BANDS = (
    ("0-500", 0),
    ("500-1000", 500),
    ("1000-2500", 1000),
    ("2500-5000", 2500),
    ("5000-10000", 5000),
    ("10000+", 10000),
)


def value_band(amount_cents) -> F.Column:
    """The band label of an amount in cents; ``invalid`` when it has no cent value."""
    expr = F.when(amount_cents.isNull(), F.lit("invalid"))
    for (label, _), (_, upper) in zip(VALUE_BANDS, VALUE_BANDS[1:]):
        expr = expr.when(amount_cents < upper, F.lit(label))
    return expr.otherwise(F.lit(VALUE_BANDS[-1][0]))


def value_bands(stg_orders: DataFrame) -> DataFrame:
    """Orders and exact revenue per status and value band, with the band's share of the status."""
    c = cents("amount")
    per_band = stg_orders.groupBy("status", value_band(c).alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("_revenue")
    )
    status_total = F.sum("orders").over(Window.partitionBy("status"))
    return per_band.select(
        "status",
        "band",
        "orders",
        as_double("_revenue").alias("revenue"),
        percent("orders", status_total).alias("share_pct"),
    )


def order_value_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of clean order amounts over fixed value bands, per status."""
    use_utc(spark)
    return value_bands(staged(spark, source_dir, ORDERS))


# Expected-result SQL (DuckDB) over the raw table views.
def _expected_sql() -> dict[str, str]:
    from shoplake.plans.marts import FACT_ORDERS_SQL, STG_ORDERS_SQL, _mean_sql, _money_sql, _pct_sql

    fact = f"({FACT_ORDERS_SQL})"
    money = _money_sql("amount")
    daily = (
        f"SELECT CAST(order_date AS DATE) AS order_date, product_id, count(*) AS orders, "
        f"CAST(coalesce(sum({money}), 0) AS DOUBLE) AS revenue, "
        f"CAST(coalesce(sum({money}) FILTER (WHERE status = 'delivered'), 0) AS DOUBLE) AS delivered_revenue, "
        f"count_if(status = 'cancelled') AS cancelled "
        f"FROM {fact} WHERE order_date IS NOT NULL GROUP BY 1, 2"
    )
    monthly = (
        f"SELECT order_month, orders, buyers, CAST(revenue AS DOUBLE) AS revenue, "
        f"{_mean_sql('revenue', 'priced')} AS avg_order_value, "
        f"{_pct_sql('cancelled', 'orders')} AS cancellation_rate_pct, completed FROM ("
        f"SELECT order_month, count(*) AS orders, count(DISTINCT user_id) AS buyers, "
        f"coalesce(sum({money}), 0) AS revenue, count({money}) AS priced, "
        f"count_if(status = 'cancelled') AS cancelled, count_if(status = 'delivered') AS completed "
        f"FROM {fact} WHERE order_month IS NOT NULL GROUP BY order_month)"
    )
    pid = "product_id"
    top = (
        f"SELECT order_month, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DOUBLE) AS revenue, orders, "
        f"CASE WHEN month_revenue > 0 THEN ((2 * 10000 * CAST(revenue * 100 AS HUGEINT) + CAST(month_revenue * 100 AS HUGEINT)) "
        f"// (2 * CAST(month_revenue * 100 AS HUGEINT))) / 100.0 END AS revenue_share_pct FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, {pid}) AS rank, "
        f"sum(revenue) OVER (PARTITION BY order_month) AS month_revenue FROM ("
        f"SELECT order_month, {pid}, coalesce(sum({money}), 0) AS revenue, count(*) AS orders FROM {fact} "
        f"WHERE order_month IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10"
    )
    profile = (
        f"SELECT order_day_of_week, order_hour, orders, CAST(revenue AS DOUBLE) AS revenue, "
        f"{_mean_sql('revenue', 'priced')} AS avg_order_value, {_pct_sql('orders', 'total')} AS share_pct FROM ("
        f"SELECT order_day_of_week, order_hour, count(*) AS orders, coalesce(sum({money}), 0) AS revenue, "
        f"count({money}) AS priced, (SELECT count(*) FROM {fact} WHERE order_timestamp IS NOT NULL) AS total "
        f"FROM {fact} WHERE order_timestamp IS NOT NULL GROUP BY 1, 2)"
    )
    months = (
        f"SELECT user_id, order_month, count(*) AS month_orders FROM {fact} "
        f"WHERE order_month IS NOT NULL GROUP BY 1, 2"
    )
    firsts = f"SELECT user_id, min(order_month) AS first_month FROM ({months}) GROUP BY 1"
    cohort = (
        f"SELECT cohort_month, months_since, cohort_size, active_users, "
        f"{_pct_sql('active_users', 'cohort_size')} AS retention_pct FROM ("
        f"SELECT f.first_month AS cohort_month, CAST(date_diff('month', f.first_month, m.order_month) AS INTEGER) AS months_since, "
        f"count(*) AS active_users, any_value(s.cohort_size) AS cohort_size FROM ({months}) m JOIN ({firsts}) f USING (user_id) "
        f"JOIN (SELECT first_month, count(*) AS cohort_size FROM ({firsts}) GROUP BY 1) s ON s.first_month = f.first_month "
        f"GROUP BY 1, 2)"
    )
    ret = '"returning"'  # a reserved word in DuckDB
    returning = (
        f"SELECT order_month, buyers, {ret}, buyers - {ret} AS new_buyers, multi_order, "
        f"{_pct_sql(ret, 'buyers')} AS returning_pct FROM ("
        f"SELECT m.order_month, count(*) AS buyers, count_if(m.order_month > f.first_month) AS {ret}, "
        f"count_if(m.month_orders >= 2) AS multi_order FROM ({months}) m JOIN ({firsts}) f USING (user_id) GROUP BY 1)"
    )
    band = " ".join(
        f"WHEN c < {upper} THEN '{label}'" for (label, _), (_, upper) in zip(VALUE_BANDS, VALUE_BANDS[1:])
    )
    bands = (
        f"SELECT status, band, orders, CAST(revenue AS DOUBLE) AS revenue, "
        f"{_pct_sql('orders', 'status_orders')} AS share_pct FROM ("
        f"SELECT *, sum(orders) OVER (PARTITION BY status) AS status_orders FROM ("
        f"SELECT status, CASE WHEN c IS NULL THEN 'invalid' {band} ELSE '{VALUE_BANDS[-1][0]}' END AS band, "
        f"count(*) AS orders, coalesce(sum(c), 0) AS revenue FROM (SELECT status, {money} AS c FROM ({STG_ORDERS_SQL})) "
        f"GROUP BY 1, 2))"
    )
    per_day = (
        f"SELECT product_id, CAST(order_date AS DATE) AS day, count(*) AS orders, coalesce(sum({money}), 0) AS revenue "
        f"FROM {fact} WHERE order_date IS NOT NULL GROUP BY 1, 2"
    )
    rolling = (
        f"SELECT product_id, day, orders, CAST(revenue AS DOUBLE) AS revenue, "
        f"CAST(sum(orders) OVER w AS BIGINT) AS orders_7d, CAST(sum(revenue) OVER w AS DOUBLE) AS revenue_7d FROM ("
        f"SELECT c.product_id, c.day, coalesce(p.orders, 0) AS orders, coalesce(p.revenue, 0) AS revenue FROM ("
        f"SELECT product_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day "
        f"FROM ({per_day}) GROUP BY product_id) c LEFT JOIN ({per_day}) p USING (product_id, day)) "
        f"WINDOW w AS (PARTITION BY product_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    )
    from shoplake.plans.marts import DIM_USERS_SQL

    spenders = (
        f"SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, user_id) AS INTEGER) AS rank, user_id, "
        f"total_spent, total_orders, avg_order_value, total_sessions FROM ({DIM_USERS_SQL}) "
        f"ORDER BY total_spent DESC, user_id LIMIT 100"
    )
    score = "CAST(1 + floor(5 * (row_number() OVER (ORDER BY {m}) - 1) / count(*) OVER ()) AS INTEGER)"
    rfm = (
        f"SELECT user_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary, r_score, f_score, m_score, "
        f"CAST(r_score * 100 + f_score * 10 + m_score AS INTEGER) AS rfm FROM ("
        f"SELECT *, {score.format(m='recency_days DESC, user_id')} AS r_score, "
        f"{score.format(m='frequency, user_id')} AS f_score, {score.format(m='monetary, user_id')} AS m_score FROM ("
        f"SELECT user_id, CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(order_timestamp))) "
        f"/ 86400000000) AS BIGINT) AS recency_days, count(*) AS frequency, coalesce(sum({money}), 0) AS monetary "
        f"FROM {fact} WHERE order_timestamp IS NOT NULL GROUP BY user_id))"
    )
    return {
        "top_spenders": spenders,
        "user_rfm_scores": rfm,
        "daily_product_revenue": daily,
        "monthly_order_summary": monthly,
        "monthly_top_products": top,
        "order_hour_weekday_profile": profile,
        "cohort_retention": cohort,
        "returning_buyers_monthly": returning,
        "order_value_bands": bands,
        "product_revenue_rolling_7d": rolling,
    }


_EXPECTED = _expected_sql()
DAILY_PRODUCT_REVENUE_SQL = _EXPECTED["daily_product_revenue"]
MONTHLY_ORDER_SUMMARY_SQL = _EXPECTED["monthly_order_summary"]
MONTHLY_TOP_PRODUCTS_SQL = _EXPECTED["monthly_top_products"]
TOP_SPENDERS_SQL = _EXPECTED["top_spenders"]
USER_RFM_SCORES_SQL = _EXPECTED["user_rfm_scores"]
ORDER_HOUR_WEEKDAY_PROFILE_SQL = _EXPECTED["order_hour_weekday_profile"]
COHORT_RETENTION_SQL = _EXPECTED["cohort_retention"]
RETURNING_BUYERS_MONTHLY_SQL = _EXPECTED["returning_buyers_monthly"]
ORDER_VALUE_BANDS_SQL = _EXPECTED["order_value_bands"]
PRODUCT_REVENUE_ROLLING_7D_SQL = _EXPECTED["product_revenue_rolling_7d"]
