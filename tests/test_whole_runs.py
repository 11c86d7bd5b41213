"""Results of runs over several tables: exports, reports, the full refresh; and the rank error of quantiles."""

from __future__ import annotations

import math
from collections import defaultdict

from shoplake.feeds import FEEDS
from shoplake.plans import building_blocks, estimates, silver
from shoplake.sources import read_bronze
from tests.conftest import data_dir


def test_table_report_describes_raw_and_clean_tables(spark):
    source = data_dir("sf0.01")
    report = {r["table"]: r for r in building_blocks.table_report(spark, source).collect()}
    assert len(report) == 6
    for feed in FEEDS.values():
        for name, table in ((feed.bronze_table, read_bronze(spark, source, feed)), (feed.silver_table, silver.clean_from_source(spark, source, feed))):
            row = report[name]
            assert (row.row_count, row.column_count, row.schema) == (table.count(), len(table.columns), ", ".join(table.columns))


def test_quantiles_are_amounts_within_their_rank_error(spark):
    source = data_dir("sf0.1")
    amounts = defaultdict(list)
    for r in silver.clean_from_source(spark, source, FEEDS["orders"]).select("product_id", "amount").collect():
        if not math.isnan(r.amount):
            amounts[r.product_id].append(r.amount)
    found = estimates.approx_order_amount_quantiles(spark, source).collect()
    assert {r.product_id: r.orders for r in found} == {product: len(values) for product, values in amounts.items()}
    for r in found:
        values = sorted(amounts[r.product_id])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert ranks and min(abs(i - math.ceil(q * len(values))) for i in ranks) <= 0.01 * len(values)
