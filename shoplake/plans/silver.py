"""Clean (silver) tables: full rebuilds of each feed from its whole raw table.

Recipe per feed: keep the row with the least source position for every id
(before validation), keep the survivor only if it passes the feed's rules,
parse its event time, stamp the run time and drop the source columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.feeds import FEEDS, INVENTORY, ORDERS, SESSIONS, Feed
from shoplake.functions import parse_event_time
from shoplake.operators.cleaning import dedup_by_position, label_rejects, survivor_order, validate
from shoplake.session import store_dir, use_utc
from shoplake.sources import TableStore, read_bronze


def clean_feed(feed: Feed, bronze: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """The clean table of ``feed`` built from its raw rows, as a lazy plan."""
    return validate(dedup_by_position(bronze, feed), feed).select(*clean_columns(feed, processed_at))


def clean_columns(feed: Feed, processed_at: Column | None = None) -> list[Column]:
    """The columns of the clean table, from those of raw rows."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    cols = [
        parse_event_time("timestamp").alias("timestamp") if c == "timestamp" else F.col(c)
        for c in feed.payload_columns
    ]
    return [*cols, stamp.alias("processed_timestamp")]


def clean_from_source(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """The clean table of ``feed`` computed from the raw table in ``source_dir``."""
    use_utc(spark)
    return clean_feed(feed, read_bronze(spark, source_dir, feed))


@dataclass(frozen=True)
class RebuildReport:
    feed: str
    bronze_rows: int
    silver_rows: int
    path: str

    @property
    def rows_removed(self) -> int:
        return self.bronze_rows - self.silver_rows


def rebuild_silver(
    spark: SparkSession, feed: Feed, bronze: DataFrame, store: TableStore
) -> RebuildReport:
    """Replace the clean table of ``feed`` as a whole, counting rows in the same pass.

    Both counts are observed on the one write, so they describe exactly the
    raw snapshot that produced the stored table, and the raw table is read once.
    """
    use_utc(spark)
    raw_obs = Observation(f"{feed.name}_raw_rows")
    clean_obs = Observation(f"{feed.name}_clean_rows")
    raw = bronze.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    clean = clean_feed(feed, raw).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    path = store.write(feed.silver_table, clean)
    return RebuildReport(feed.name, raw_obs.get["rows"], clean_obs.get["rows"], path)


def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore(spark, store_dir(spark, source_dir))


def _silver_job(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    store = _store(spark, source_dir)
    rebuild_silver(spark, feed, read_bronze(spark, source_dir, feed), store)
    return store.read(feed.silver_table)


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean orders table from the whole raw orders table and return it."""
    return _silver_job(spark, source_dir, ORDERS)


def silver_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean sessions table from the whole raw sessions table and return it."""
    return _silver_job(spark, source_dir, SESSIONS)


def silver_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean inventory table from the whole raw inventory table and return it."""
    return _silver_job(spark, source_dir, INVENTORY)


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the three clean tables and report raw rows, clean rows and rows removed per feed."""
    store = _store(spark, source_dir)
    reports = [
        rebuild_silver(spark, f, read_bronze(spark, source_dir, f), store) for f in FEEDS.values()
    ]
    return spark.createDataFrame(
        [(r.feed, r.bronze_rows, r.silver_rows, r.rows_removed) for r in reports],
        "feed string, bronze_rows bigint, silver_rows bigint, rows_removed bigint",
    )


class RefreshError(RuntimeError):
    """Raised after a refresh in which at least one feed failed; the others completed."""

    def __init__(self, failures: dict[str, BaseException], report: DataFrame | None):
        super().__init__(f"clean tables failed to rebuild: {sorted(failures)}")
        self.failures = failures
        self.report = report


def table_summary(df: DataFrame, table: str) -> DataFrame:
    """One row: table name, row count, column count and column list of ``df``."""
    names = df.columns
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table"),
        "row_count",
        F.lit(len(names)).cast("int").alias("column_count"),
        F.lit(", ".join(names)).alias("schema"),
    )


def refresh_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily refresh: rebuild the three clean tables, read each back and report it.

    Each table is replaced only when its rebuild succeeds.  A failing feed does
    not stop the others; the job raises :class:`RefreshError` at the end.
    """
    store = _store(spark, source_dir)
    failures: dict[str, BaseException] = {}
    summaries = []
    for f in FEEDS.values():
        try:
            rebuild_silver(spark, f, read_bronze(spark, source_dir, f), store)
            summaries.append(table_summary(store.read(f.silver_table), f.silver_table))
        except Exception as exc:  # reported after the other feeds finish
            failures[f.name] = exc
    report = None
    if summaries:
        report = summaries[0]
        for s in summaries[1:]:
            report = report.unionByName(s)
    if failures:
        raise RefreshError(failures, report)
    return report


def rejects(spark: SparkSession, source_dir: str, feed: Feed, store: TableStore | None = None) -> DataFrame:
    """Quarantine the raw rows of ``feed`` that miss the clean table, with the first reason."""
    use_utc(spark)
    store = store or _store(spark, source_dir)
    out = label_rejects(read_bronze(spark, source_dir, feed), feed)
    return store.save_and_register(f"{feed.name}_rejects", out)


def orders_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows that do not reach the clean table, with the first reason."""
    return rejects(spark, source_dir, ORDERS)


def sessions_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw session rows that do not reach the clean table, with the first reason."""
    return rejects(spark, source_dir, SESSIONS)


def inventory_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw inventory rows that do not reach the clean table, with the first reason."""
    return rejects(spark, source_dir, INVENTORY)


# Expected-result SQL (DuckDB) for the clean tables, without the run-time stamp.
# Each is a SELECT over the raw table view named ``<feed>_bronze``; other
# queries' expected-result SQL embeds them as CTEs.
def _event_time_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, "
        r"'\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') "
        f"THEN CASE WHEN regexp_matches({col}, " r"'(Z|[+-]\d{2}:\d{2})$') "
        f"THEN try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"ELSE try_cast({col} AS TIMESTAMP) END END"
    )


def survivor_order_sql(feed: Feed) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in survivor_order(feed))


def _clean_sql(feed: Feed) -> str:
    required = " AND ".join(f"{c} IS NOT NULL" for c, _ in feed.required)
    allowed = ", ".join(f"'{v}'" for v in feed.allowed_values)
    cols = ", ".join(
        f"{_event_time_sql('timestamp')} AS timestamp" if c == "timestamp" else c
        for c in feed.payload_columns
    )
    return (
        f"SELECT {cols} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {feed.key} "
        f"ORDER BY {survivor_order_sql(feed)}) AS rn FROM {feed.bronze_table}) d "
        f"WHERE rn = 1 AND {required} AND {feed.positive} > 0 "
        f"AND {feed.allowed_column} IN ({allowed})"
    )


def survivors_sql(feed: Feed) -> str:
    """Valid dedup survivors with every raw column and the parsed event time ``t``."""
    required = " AND ".join(f"{c} IS NOT NULL" for c, _ in feed.required)
    allowed = ", ".join(f"'{v}'" for v in feed.allowed_values)
    return (
        f"SELECT *, {_event_time_sql('timestamp')} AS t FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {feed.key} "
        f"ORDER BY {survivor_order_sql(feed)}) AS rn FROM {feed.bronze_table}) d "
        f"WHERE rn = 1 AND {required} AND {feed.positive} > 0 "
        f"AND {feed.allowed_column} IN ({allowed})"
    )


EVENT_TIME_SQL = _event_time_sql("timestamp")
CLEAN_ORDERS_SQL = _clean_sql(ORDERS)
CLEAN_SESSIONS_SQL = _clean_sql(SESSIONS)
CLEAN_INVENTORY_SQL = _clean_sql(INVENTORY)
CLEAN_SQL = {"orders": CLEAN_ORDERS_SQL, "sessions": CLEAN_SESSIONS_SQL, "inventory": CLEAN_INVENTORY_SQL}

CLEANING_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS feed, (SELECT count(*) FROM {name}_bronze) AS bronze_rows, "
    f"(SELECT count(*) FROM ({sql})) AS silver_rows, "
    f"(SELECT count(*) FROM {name}_bronze) - (SELECT count(*) FROM ({sql})) AS rows_removed"
    for name, sql in CLEAN_SQL.items()
)


def _rejects_sql(feed: Feed) -> str:
    cols = ", ".join(feed.raw_columns)
    whens = []
    for column, reason in feed.required:
        whens.append(f"WHEN {column} IS NULL THEN '{reason}'")
        if column == feed.positive:
            whens.append(f"WHEN NOT ({column} > 0) THEN '{feed.positive_reason}'")
    allowed = ", ".join(f"'{v}'" for v in feed.allowed_values)
    whens.append(
        f"WHEN {feed.allowed_column} IS NULL OR {feed.allowed_column} NOT IN ({allowed}) "
        f"THEN '{feed.allowed_reason}'"
    )
    return (
        f"SELECT {cols}, reason FROM (SELECT {cols}, CASE WHEN rn > 1 THEN 'duplicate' "
        + " ".join(whens)
        + f" END AS reason FROM (SELECT *, row_number() OVER (PARTITION BY {feed.key} "
        f"ORDER BY {survivor_order_sql(feed)}) AS rn "
        f"FROM {feed.bronze_table}) r) x WHERE reason IS NOT NULL"
    )


ORDERS_REJECTS_SQL = _rejects_sql(ORDERS)
SESSIONS_REJECTS_SQL = _rejects_sql(SESSIONS)
INVENTORY_REJECTS_SQL = _rejects_sql(INVENTORY)
