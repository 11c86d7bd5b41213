"""Reports, checks and analytics against their expected-result SQL on real and dirty inputs."""

from __future__ import annotations

import pytest

from shoplake.plans import baskets, building_blocks, estimates, history, profiles, quality, revenue
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (quality.check_unique_raw, quality.CHECK_UNIQUE_SQL),
        (quality.check_not_null_raw, quality.CHECK_NOT_NULL_SQL),
        (quality.check_accepted_values_raw, quality.CHECK_ACCEPTED_VALUES_SQL),
        (quality.raw_table_report, quality.RAW_TABLE_REPORT_SQL),
        (quality.reingested_messages, quality.REINGESTED_MESSAGES_SQL),
        (quality.duplicate_message_report, quality.DUPLICATE_MESSAGE_REPORT_SQL),
        (quality.data_tests, quality.DATA_TESTS_SQL),
        (revenue.daily_product_revenue, revenue.DAILY_PRODUCT_REVENUE_SQL),
        (revenue.monthly_order_summary, revenue.MONTHLY_ORDER_SUMMARY_SQL),
        (history.order_latest_status, history.ORDER_LATEST_STATUS_SQL),
        (history.order_status_history, history.ORDER_STATUS_HISTORY_SQL),
        (history.order_fulfilment_times, history.ORDER_FULFILMENT_TIMES_SQL),
        (history.fulfilment_time_by_product, history.FULFILMENT_TIME_BY_PRODUCT_SQL),
        (quality.event_time_parse_report, quality.EVENT_TIME_PARSE_REPORT_SQL),
        (quality.daily_quality_scorecard, quality.DAILY_QUALITY_SCORECARD_SQL),
        (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
        (quality.offset_gap_report, quality.OFFSET_GAP_REPORT_SQL),
        (quality.freshness_check, quality.FRESHNESS_CHECK_SQL),
        (revenue.monthly_top_products, revenue.MONTHLY_TOP_PRODUCTS_SQL),
        (revenue.order_hour_weekday_profile, revenue.ORDER_HOUR_WEEKDAY_PROFILE_SQL),
        (revenue.cohort_retention, revenue.COHORT_RETENTION_SQL),
        (revenue.returning_buyers_monthly, revenue.RETURNING_BUYERS_MONTHLY_SQL),
        (revenue.order_value_bands, revenue.ORDER_VALUE_BANDS_SQL),
        (revenue.product_revenue_rolling_7d, revenue.PRODUCT_REVENUE_ROLLING_7D_SQL),
        (revenue.top_spenders, revenue.TOP_SPENDERS_SQL),
        (revenue.user_rfm_scores, revenue.USER_RFM_SCORES_SQL),
        (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
        (profiles.profile_raw_tables, profiles.PROFILE_RAW_TABLES_SQL),
        (estimates.heavy_hitter_users, estimates.HEAVY_HITTER_USERS_SQL),
        (building_blocks.scan_raw_orders, building_blocks.SCAN_RAW_ORDERS_SQL),
        (building_blocks.raw_orders_without_lineage, building_blocks.RAW_ORDERS_WITHOUT_LINEAGE_SQL),
        (building_blocks.orders_with_required_fields, building_blocks.ORDERS_WITH_REQUIRED_FIELDS_SQL),
        (building_blocks.orders_with_positive_amount, building_blocks.ORDERS_WITH_POSITIVE_AMOUNT_SQL),
        (building_blocks.orders_with_allowed_status, building_blocks.ORDERS_WITH_ALLOWED_STATUS_SQL),
        (building_blocks.first_order_rows, building_blocks.FIRST_ORDER_ROWS_SQL),
        (building_blocks.table_row_counts, building_blocks.TABLE_ROW_COUNTS_SQL),
        (building_blocks.orders_per_product, building_blocks.ORDERS_PER_PRODUCT_SQL),
        (building_blocks.revenue_per_product, building_blocks.REVENUE_PER_PRODUCT_SQL),
        (building_blocks.mean_order_value_per_product, building_blocks.MEAN_ORDER_VALUE_PER_PRODUCT_SQL),
        (building_blocks.status_counts_per_product, building_blocks.STATUS_COUNTS_PER_PRODUCT_SQL),
        (building_blocks.cancellation_rate_per_product, building_blocks.CANCELLATION_RATE_PER_PRODUCT_SQL),
        (building_blocks.order_event_times, building_blocks.ORDER_EVENT_TIMES_SQL),
    ],
)
def test_matches_expected_sql(spark, source, job, sql):
    df = job(spark, data_dir(source))
    assert assert_matches_sql(df, sql, data_dir(source)) >= 0


def test_latest_ingested_orders_matches_expected(spark):
    src = data_dir("sf0.01")
    df = quality.latest_ingested_orders(spark, src)
    assert assert_matches_sql(df, quality.LATEST_INGESTED_ORDERS_SQL, src) == 10
