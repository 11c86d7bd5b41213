"""Cleaning operators: keep one row per key, validate, explain rejections.

Dedup runs before validation.  Among the raw rows of one id the row with the
least source position ``(kafka_partition, kafka_offset)`` survives, and only the
survivor is validated, so an id whose survivor is invalid disappears even if a
later copy was valid.  Rows without an id form one group of their own.

Copies at one position are normally identical.  So that the survivor is
deterministic even when they are not, ties are broken by ingestion time and
then by the payload columns, all ascending with nulls first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.feeds import Feed

POSITION = ("kafka_partition", "kafka_offset")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each key group in ``order_by`` order.

    ``row_number() == 1`` lets Spark limit every group to one row on the map
    side before the shuffle, so a hot key costs one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_first", F.row_number().over(w)).filter("_first = 1").drop("_first")


def survivor_order(feed: Feed) -> list[str]:
    """Columns that order the rows of one id; the first row survives the dedup."""
    return [*POSITION, "ingestion_timestamp", *feed.payload_columns]


def dedup_by_position(df: DataFrame, feed: Feed) -> DataFrame:
    """One row per id of ``feed``: the one with the least source position."""
    order = [F.col(c).asc_nulls_first() for c in survivor_order(feed) if c in df.columns]
    return keep_first(df, [feed.key], order)


def filter_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any listed column; empty strings pass."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is above zero (NaN counts as above every number)."""
    return df.filter(F.col(column) > 0)


def filter_allowed(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Case-sensitive allow-list that also rejects null."""
    return df.filter(F.col(column).isin(list(values)))


def rule_checks(feed: Feed) -> list[tuple[str, Column]]:
    """The feed's validation rules as (reason, failing-condition) in the order they apply.

    Each condition is true exactly when the row breaks that rule and no earlier
    one, so the first true condition names the first reason a row fails.
    """
    checks: list[tuple[str, Column]] = []
    for column, reason in feed.required:
        checks.append((reason, F.col(column).isNull()))
        if column == feed.positive:
            checks.append((feed.positive_reason, ~(F.col(column) > 0)))
    allowed = F.col(feed.allowed_column).isin(list(feed.allowed_values))
    checks.append((feed.allowed_reason, F.coalesce(~allowed, F.lit(True))))
    return checks


def rejection_reason(feed: Feed) -> Column:
    """The first validation rule the row breaks, or null when it is valid."""
    expr = None
    for reason, failing in rule_checks(feed):
        expr = F.when(failing, F.lit(reason)) if expr is None else expr.when(failing, F.lit(reason))
    return expr


def is_valid(feed: Feed) -> Column:
    """True when the row passes every validation rule of the feed."""
    required = [F.col(c).isNotNull() for c, _ in feed.required]
    rules = required + [
        F.col(feed.positive) > 0,
        F.col(feed.allowed_column).isin(list(feed.allowed_values)),
    ]
    return reduce(lambda a, b: a & b, rules)


def validate(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's rules: required columns, positive value, allow-list."""
    out = filter_required(df, [c for c, _ in feed.required])
    out = filter_positive(out, feed.positive)
    return filter_allowed(out, feed.allowed_column, feed.allowed_values)


def label_rejects(raw: DataFrame, feed: Feed) -> DataFrame:
    """Every raw row that does not reach the clean table, with the first reason.

    Rows that lose the dedup are ``duplicate``; the survivor of each id is
    checked against the rules.  Identical raw rows are counted once per group
    and expanded back, and the survivor is found with an aggregate rather than
    a window, so a key holding a large share of the rows never has to sit in
    one task.
    """
    key = feed.key
    cols = feed.raw_columns
    identity = F.struct(*survivor_order(feed))
    # Distinct raw rows with their multiplicity; partial aggregation folds copies early.
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    survivor = raw.groupBy(key).agg(F.min(identity).alias("_survivor"))
    joined = distinct_rows.join(
        survivor.withColumnRenamed(key, "_key"),
        distinct_rows[key].eqNullSafe(F.col("_key")),
        "left",
    )
    is_survivor = identity.eqNullSafe(F.col("_survivor"))
    reason = rejection_reason(feed)
    # A survivor group keeps one row for the clean table; its other copies are duplicates.
    labelled = joined.select(
        *cols,
        F.when(is_survivor, reason).alias("_survivor_reason"),
        F.when(is_survivor, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("_dups"),
    )
    dups = labelled.filter("_dups > 0").select(
        *cols, F.lit("duplicate").alias("reason"), F.explode(F.sequence(F.lit(1), F.col("_dups").cast("int"))).alias("_n")
    )
    failed = labelled.filter(F.col("_survivor_reason").isNotNull()).select(
        *cols, F.col("_survivor_reason").alias("reason")
    )
    return failed.unionByName(dups.drop("_n"))
