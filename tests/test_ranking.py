"""Positions and percentiles of groups that are larger than a task."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shoplake.operators import ranking
from shoplake.operators.ranking import group_percentiles
from shoplake.plans import history
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.fixture()
def small_ranges(spark):
    """Spark joins small partitions again, which would put a test's few rows into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_percentiles_of_a_group_that_spans_partitions(spark, small_ranges):
    rows = [("large", float(i * 7919 % 1000), i) for i in range(5000)] + [("small", 3.0, 9000), (None, 1.0, 9001), (None, 2.0, 9002)]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    found = {r.g: (r.n, r.low, r.mid, r.top) for r in group_percentiles(df, ["g"], "v", "id", {"low": 1, "mid": 50, "top": 100}, "n").collect()}
    values = sorted(v for g, v, _ in rows if g == "large")
    assert found.pop("large") == (5000, *[values[math.ceil(5000 * p / 100) - 1] for p in (1, 50, 100)])
    assert found == {"small": (1, 3.0, 3.0, 3.0), None: (2, 1.0, 1.0, 2.0)}


def test_no_task_holds_a_whole_group(spark, small_ranges):
    df = spark.range(4000).select(F.lit("one").alias("g"), (F.col("id") % 10).alias("v"), "id")
    parts = ranking._in_ranges(df, [F.col(c) for c in ("g", "v", "id")]).groupBy("_part").count().collect()
    assert len(parts) > 1 and max(r["count"] for r in parts) < 4000


def test_fulfilment_times_equal_sql(spark):
    source = data_dir("sf0.01")
    assert assert_matches_sql(history.fulfilment_time_by_product(spark, source), history.FULFILMENT_TIME_BY_PRODUCT_SQL, source) > 0
