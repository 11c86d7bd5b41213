"""Column profiles of the raw tables, as a base for quality rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampType

from shoplake.feeds import FEEDS, LINEAGE_COLUMNS, Feed
from shoplake.session import use_utc
from shoplake.sources import read_bronze


def _cell(field: StructField) -> Column:
    """A column's value as text that is the same for equal values, with the column's name and kind."""
    kinds = {StringType(): "text", TimestampType(): "time"}
    # Adding zero turns -0.0 into 0.0.
    value = F.col(field.name) + F.lit(0.0) if field.dataType == DoubleType() else F.col(field.name)
    return F.struct(
        F.lit(field.name).alias("column"),
        F.lit(kinds.get(field.dataType, "number")).alias("kind"),
        value.cast("string").alias("value"),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column: missing, distinct, most frequent and extreme values.

    Equal values are counted where they are read, and all figures come from the
    distinct values and their counts.  Every column also has a null that counts for
    nothing, so that a table without rows has a profile too.
    """
    blank = table.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields])
    none = blank.select(F.explode(F.array(*map(_cell, blank.schema.fields))).alias("cell")).select("cell.*", F.lit(0).cast("long").alias("n"))
    values = (
        table.select(F.explode(F.array(*map(_cell, table.schema.fields))).alias("cell"))
        .groupBy("cell.column", "cell.kind", "cell.value")
        .agg(F.count(F.lit(1)).alias("n"))
        .unionByName(none)
    )

    def only(kind: str, figure: Column) -> Column:
        return F.when(F.col("kind") == kind, figure)

    number = only("number", F.col("value").try_cast("double"))
    number = F.when(~F.isnan(number), number)
    time = only("time", F.col("value").try_cast("timestamp"))
    length = only("text", F.length("value")).cast("long")
    rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (
        values.groupBy("column", "kind")
        .agg(
            F.sum("n").alias("rows"),
            rows_where(F.col("value").isNull()).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.max(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("top_count"),
            rows_where(F.col("value") == "").alias("empty_values"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.min(time).alias("min_time"),
            F.max(time).alias("max_time"),
        )
        .withColumn("empty_values", only("text", F.col("empty_values")))
        .drop("kind")
    )


def profile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile of every column of the three raw tables."""
    use_utc(spark)
    profiles = [
        profile_columns(read_bronze(spark, source_dir, feed).select(*feed.raw_columns)).select(F.lit(feed.name).alias("table"), "*")
        for feed in FEEDS.values()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _profile_sql(feed: Feed, column: str, kind: str) -> str:
    value = f"{column} + 0.0" if kind == "double" else column
    text, time = kind == "string", kind == "timestamp"
    number = f"CAST({column} AS DOUBLE)" if not text and not time else None
    figures = {
        "empty_values": ("BIGINT", text and f"count_if({column} = '')"),
        "min_length": ("BIGINT", text and f"min(length({column}))"),
        "max_length": ("BIGINT", text and f"max(length({column}))"),
        "min_number": ("DOUBLE", number and f"min({number}) FILTER (WHERE NOT isnan({number}))"),
        "max_number": ("DOUBLE", number and f"max({number}) FILTER (WHERE NOT isnan({number}))"),
        "min_time": ("TIMESTAMPTZ", time and f"min({column})"),
        "max_time": ("TIMESTAMPTZ", time and f"max({column})"),
    }
    typed = ", ".join(f"CAST({figure or 'NULL'} AS {type_}) AS {name}" for name, (type_, figure) in figures.items())
    counted = f"SELECT count(*) AS n FROM {feed.bronze_table} WHERE {column} IS NOT NULL GROUP BY {value}"
    return (
        f"SELECT '{feed.name}' AS \"table\", '{column}' AS \"column\", count(*) AS rows, count(*) - count({column}) AS nulls, "
        f"(SELECT count(*) FROM ({counted})) AS distinct_values, "
        f"(SELECT coalesce(max(n), 0) FROM ({counted})) AS top_count, {typed} FROM {feed.bronze_table}"
    )


PROFILE_RAW_TABLES_SQL = " UNION ALL ".join(
    _profile_sql(feed, column, kind)
    for feed in FEEDS.values()
    for column, kind in [*feed.payload_fields, *zip(LINEAGE_COLUMNS, ("int", "long", "timestamp"))]
)
