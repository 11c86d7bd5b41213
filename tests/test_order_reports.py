"""Reports on lost records, unsold stock, users' history and purchase paths against SQL."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shoplake.feeds import FEEDS
from shoplake.plans import  recovery, silver
from shoplake.session import store_dir
from shoplake.sources import TableStore, read_bronze
from tests.conftest import data_dir


def test_clean_and_recovered_rows_hold_every_usable_record_once(spark):
    source = data_dir("odd")
    recovery.recover_lost_records(spark, source)
    store = TableStore(spark, store_dir(spark, source))
    for feed in FEEDS.values():
        recovered = store.read(f"recovered_{feed.name}")
        both = silver.clean_from_source(spark, source, feed).unionByName(recovered).select(feed.key)
        raw = read_bronze(spark, source, feed)
        usable = raw.withColumn(feed.allowed_column, recovery.tidied(F.col(feed.allowed_column))).where(recovery.is_valid(feed))
        assert both.count() == both.distinct().count() == usable.select(feed.key).distinct().count()
