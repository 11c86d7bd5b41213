"""Data checks.  A check returns the failing rows or values; it passes when it returns none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Non-null values occurring in more than one row: ``(table_name, value, n)``."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull())
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select(F.lit(table_name).alias("table_name"), F.col("value").cast("string"), "n")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is null, unchanged."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str], table_name: str
) -> DataFrame:
    """Distinct non-null values outside ``values`` with their row counts.

    Comparison is exact: case, spaces and invisible characters count.
    """
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("value").cast("string"),
            "n",
        )
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-null values occurring more than once."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("failures"))
    )
