"""Clean tables, staging and marts against their expected-result SQL on real and dirty inputs."""

from __future__ import annotations

import pytest

from shoplake.plans import marts, silver, staging
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

SOURCES = ["sf0.01", "odd"]


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize(
    "job, sql",
    [
        (silver.silver_orders, silver.CLEAN_ORDERS_SQL),
        (silver.silver_sessions, silver.CLEAN_SESSIONS_SQL),
        (silver.silver_inventory, silver.CLEAN_INVENTORY_SQL),
    ],
)
def test_clean_tables_match_expected(spark, source, job, sql):
    df = job(spark, data_dir(source)).drop("processed_timestamp")
    assert assert_matches_sql(df, sql, data_dir(source)) > 0


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize(
    "job, sql",
    [
        (marts.fact_orders, marts.FACT_ORDERS_SQL),
        (marts.dim_products, marts.DIM_PRODUCTS_SQL),
        (marts.dim_users, marts.DIM_USERS_SQL),
        (marts.build_marts, marts.BUILD_MARTS_SQL),
        (silver.cleaning_audit, silver.CLEANING_AUDIT_SQL),
        (silver.orders_rejects, silver.ORDERS_REJECTS_SQL),
        (silver.sessions_rejects, silver.SESSIONS_REJECTS_SQL),
        (silver.inventory_rejects, silver.INVENTORY_REJECTS_SQL),
    ],
)
def test_marts_and_audits_match_expected(spark, source, job, sql):
    df = job(spark, data_dir(source))
    assert assert_matches_sql(df, sql, data_dir(source)) > 0


def test_staging_renames_time_and_registers_view(spark):
    df = staging.stg_orders(spark, data_dir("sf0.001"))
    assert df.columns == [
        "order_id", "user_id", "product_id", "amount", "status", "order_timestamp", "processed_timestamp",
    ]
    assert spark.table("stg_orders").count() == df.count()
    assert "stg_sessions" in [t.name for t in spark.catalog.listTables()] or staging.stg_sessions(
        spark, data_dir("sf0.001")
    ).count() > 0


def test_rejects_plus_clean_rows_equal_raw_rows(spark):
    src = data_dir("odd")
    for job, rej in [
        (silver.silver_orders, silver.orders_rejects),
        (silver.silver_sessions, silver.sessions_rejects),
        (silver.silver_inventory, silver.inventory_rejects),
    ]:
        clean = job(spark, src).count()
        rejected = rej(spark, src).count()
        raw_name = {"silver_orders": "orders", "silver_sessions": "sessions", "silver_inventory": "inventory"}[
            job.__name__
        ]
        raw = spark.read.parquet(f"{src}/{raw_name}_bronze.parquet").count()
        assert clean + rejected == raw


def test_marts_agree_on_order_count(spark):
    rows = {r["mart"]: r for r in marts.build_marts(spark, data_dir("odd")).collect()}
    assert rows["fact_orders"]["orders"] == rows["dim_products"]["orders"] == rows["dim_users"]["orders"]
