"""Which products the same users buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.feeds import ORDERS
from shoplake.plans.marts import STG_ORDERS_SQL
from shoplake.plans.staging import staged
from shoplake.session import use_utc


def product_pairs(orders: DataFrame) -> DataFrame:
    """For every two products that some user bought both of: their buyers, and how far those exceed chance.

    A user's orders fold into one set of products before any pair is made, and pairs
    are counted where they arise, so what is shuffled grows with users and with
    different pairs, not with orders.  A product paired with itself gives its buyers.
    """
    users = orders.groupBy("user_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    from_here = F.slice("products", F.col("at") + 1, F.size("products"))
    counts = (
        users.select("products", F.posexplode("products").alias("at", "product_a"))
        .select("product_a", F.explode(from_here).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("buyers_both"))
    )
    buyers = counts.where("product_a = product_b")
    everyone = users.agg(F.count(F.lit(1))).scalar()
    return (
        counts.where("product_a != product_b")
        .join(buyers.select("product_a", F.col("buyers_both").alias("buyers_a")), "product_a")
        .join(buyers.select("product_b", F.col("buyers_both").alias("buyers_b")), "product_b")
        .withColumn("lift", F.col("buyers_both") * everyone / (F.col("buyers_a") * F.col("buyers_b")))
        .select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", "lift")
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought by the same users, for cross-selling."""
    use_utc(spark)
    return product_pairs(staged(spark, source_dir, ORDERS))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, product_id FROM ({STG_ORDERS_SQL})),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, any_value(x.n) AS buyers_a, any_value(y.n) AS buyers_b,
  count(*) AS buyers_both,
  count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id
GROUP BY 1, 2
"""
