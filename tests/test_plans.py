"""Physical-plan properties: shuffles where they must be, pruning and pushdown, no Python in plans."""

from __future__ import annotations

from shoplake.feeds import ORDERS, SESSIONS
from shoplake.plans import building_blocks, marts, staging
from shoplake.plans.silver import clean_from_source
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_one_shuffle_with_map_side_limit(spark):
    plan = _plan(clean_from_source(spark, data_dir("sf0.001"), ORDERS))
    assert plan.count("Exchange hashpartitioning(order_id") == 1
    assert plan.count("Exchange") == 1
    assert plan.count("WindowGroupLimit") == 2


def test_fact_orders_adds_no_shuffle(spark):
    stg = staging.staged(spark, data_dir("sf0.001"), ORDERS)
    assert _plan(marts.build_fact_orders(stg)).count("Exchange") == _plan(stg).count("Exchange") == 1


def test_key_filter_reaches_the_scan(spark):
    plan = _plan(marts.build_dim_products(staging.staged(spark, data_dir("sf0.001"), ORDERS)))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_projection_prunes_the_scan(spark):
    plan = _plan(building_blocks.raw_orders_without_lineage(spark, data_dir("sf0.001")))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "kafka_offset" not in read_schema and "ingestion_timestamp" not in read_schema
    assert "order_id" in read_schema


def test_product_mart_aggregates_map_side(spark):
    plan = _plan(marts.build_dim_products(staging.staged(spark, data_dir("sf0.001"), ORDERS)))
    assert plan.count("HashAggregate") >= 2


def test_results_do_not_depend_on_row_order_or_partitioning(spark):
    from pyspark.sql import functions as F

    from shoplake.plans.silver import clean_feed
    from shoplake.sources import read_bronze

    src = data_dir("odd")
    raw_orders = read_bronze(spark, src, ORDERS)
    raw_sessions = read_bronze(spark, src, SESSIONS)

    def marts_from(orders_raw, sessions_raw):
        o = staging.stage(ORDERS, clean_feed(ORDERS, orders_raw)).drop("processed_timestamp")
        s = staging.stage(SESSIONS, clean_feed(SESSIONS, sessions_raw)).drop("processed_timestamp")
        return marts.build_dim_products(o), marts.build_dim_users(o, s)

    base = marts_from(raw_orders, raw_sessions)
    shuffled = marts_from(
        raw_orders.repartition(7, F.rand(3)).orderBy(F.rand(5)),
        raw_sessions.repartition(3, F.rand(11)).orderBy(F.rand(13)),
    )
    for a, b in zip(base, shuffled):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
