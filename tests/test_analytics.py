"""Analytics checked against brute-force versions computed in pandas on small inputs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplake.feeds import ORDERS, SESSIONS
from shoplake.operators.graph import pagerank
from shoplake.operators.ranking import global_position
from shoplake.plans import estimates, history, marts, revenue
from shoplake.plans.staging import staged
from tests.conftest import data_dir


def _views(spark, source):
    return staged(spark, data_dir(source), SESSIONS)


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_global_position_is_a_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 17).alias("k"), F.col("id").cast("string").alias("u"))
    ranked = global_position(df, [F.desc("k"), F.asc("u")], "pos").toPandas()
    expected = ranked.sort_values(["k", "u"], ascending=[False, True]).reset_index(drop=True)
    assert list(expected.pos) == list(range(1, 5001))


def test_rfm_scores_follow_positions(spark):
    fact = marts.build_fact_orders(staged(spark, data_dir("sf0.001"), ORDERS))
    got = _pdf(revenue.rfm_scores(fact))
    n = len(got)
    r = got.sort_values(["recency_days", "user_id"], ascending=[False, True]).reset_index(drop=True)
    assert list(r.r_score) == [1 + (5 * i) // n for i in range(n)]
    f = got.sort_values(["frequency", "user_id"]).reset_index(drop=True)
    assert list(f.f_score) == [1 + (5 * i) // n for i in range(n)]


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "c", 2), ("a", "d", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["page"]: r["rank"] for r in pagerank(df, "src", "dst", "weight").collect()}
    pages = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[s], idx[d]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    for p in pages:
        assert abs(got[p] - r[idx[p]]) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def test_heavy_hitters_and_distinct_estimates_within_bounds(spark):
    src = data_dir("sf0.01")
    raw = spark.read.parquet(f"{src}/sessions_bronze.parquet")
    n = raw.count()
    exact = _pdf(raw.filter("user_id is not null").groupBy("user_id").count())
    heavy = {r["user_id"]: r["views"] for r in estimates.heavy_hitters(raw).collect()}
    assert set(exact[exact["count"] >= 0.01 * n].user_id) <= set(heavy)
    assert all(exact.set_index("user_id").loc[u, "count"] >= 0.009 * n for u in heavy)
    dau = _pdf(estimates.approx_daily_active_users(spark, src))
    views = _pdf(staged(spark, src, SESSIONS).filter("session_timestamp is not null"))
    views["day"] = views.session_timestamp.dt.date
    truth = views.groupby("day").user_id.nunique()
    errors = [abs(r.browsers - truth[r.day]) / truth[r.day] for r in dau.itertuples() if r.day in truth]
    assert max(errors) <= 0.10 and np.mean(np.array(errors) <= 0.05) >= 0.95


def test_stratified_sample_is_reproducible_and_bounded(spark):
    src = data_dir("sf0.1")
    a = estimates.stratified_order_sample(spark, src)
    b = estimates.stratified_order_sample(spark, src)
    assert sorted(r[0] for r in a.select("order_id").collect()) == sorted(r[0] for r in b.select("order_id").collect())
    counts = _pdf(staged(spark, src, ORDERS).groupBy("product_id").count()).set_index("product_id")["count"]
    sampled = _pdf(a.groupBy("product_id").count()).set_index("product_id")["count"]
    for product, n in counts.items():
        k = sampled.get(product, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def test_status_history_periods_chain(spark):
    h = _pdf(history.status_periods(spark.read.parquet(f"{data_dir('sf0.01')}/orders_bronze.parquet")))
    for _, g in h.groupby("order_id"):
        g = g.sort_values("version")
        assert list(g.version) == list(range(1, len(g) + 1))
        assert (g.status.values[1:] != g.status.values[:-1]).all()
        assert g.is_current.tolist() == [False] * (len(g) - 1) + [True]


def test_status_history_merge_equals_full_rebuild(spark):
    src = data_dir("sf0.01")
    merged = history.order_status_history(spark, src)
    full = history.status_periods(spark.read.parquet(f"{src}/orders_bronze.parquet"))
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
