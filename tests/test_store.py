"""The versioned table store: replacement is all or nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.sources import TableStore


def test_failed_write_leaves_previous_version_readable(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(5).withColumn("v", F.lit(1)))
    # A division by zero fails the job (ANSI mode) after some rows may have been written.
    failing = spark.range(100).withColumn("v", (F.lit(1) / (F.col("id") - 50)).cast("int"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store.write("t", failing.withColumn("v", F.expr("1 div (id - 50)")))
    back = store.read("t")
    assert back.count() == 5 and back.agg(F.sum("v")).first()[0] == 5
    assert len(store.versions("t")) == 1


def test_new_version_becomes_current(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(3))
    store.write("t", spark.range(7))
    assert store.read("t").count() == 7
    assert len(store.versions("t")) == 2


def test_refresh_completes_healthy_feeds_when_one_fails(spark, scratch_dir):
    import os

    from shoplake.plans import silver
    from shoplake.session import STORE_CONF
    from tests.conftest import data_dir

    src = os.path.join(scratch_dir, "lake")
    os.makedirs(src)
    # The inventory raw table is missing, so only that feed fails.
    for name in ("orders_bronze", "sessions_bronze"):
        os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    spark.conf.set(STORE_CONF, os.path.join(scratch_dir, "store"))
    try:
        with pytest.raises(silver.RefreshError) as failed:
            silver.refresh_silver(spark, src)
        assert set(failed.value.failures) == {"inventory"}
        report = {r["table"]: r["row_count"] for r in failed.value.report.collect()}
        assert set(report) == {"silver_orders", "silver_sessions"} and all(v > 0 for v in report.values())
        store = TableStore(spark, os.path.join(scratch_dir, "store"))
        assert not store.exists("silver_inventory")
    finally:
        spark.conf.unset(STORE_CONF)


def test_jobs_read_other_table_formats(spark, scratch_dir):
    from shoplake.plans import marts
    from shoplake.sources.tables import FORMAT_CONF, read_table
    from tests.conftest import data_dir

    src = data_dir("sf0.001")
    read_table(spark, src, "orders_bronze").write.orc(f"{scratch_dir}/orders_bronze")
    want = sorted(marts.dim_products(spark, src).collect())
    spark.conf.set(FORMAT_CONF, "orc")
    try:
        assert sorted(marts.dim_products(spark, scratch_dir).collect()) == want
    finally:
        spark.conf.unset(FORMAT_CONF)
