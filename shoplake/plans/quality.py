"""Data-quality jobs: declared data tests, generic checks and raw-table reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.feeds import FEEDS, INVENTORY, ORDERS, SESSIONS, Feed
from shoplake.functions import event_time_has_zone, parse_event_time, utc_date
from shoplake.operators.checks import (
    check_accepted_values,
    check_not_null,
    check_unique,
    unique_failures,
)
from shoplake.operators.cleaning import dedup_by_position, validate
from shoplake.plans.marts import build_dim_products, build_dim_users, build_fact_orders
from shoplake.plans.staging import staged
from shoplake.session import use_utc
from shoplake.sources import read_bronze, read_topic
from shoplake.streaming.ingest import unseen_messages


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# The project's declared data tests: (model, column, test).  accepted_values
# on stg_orders.status uses the clean orders allow-list.
DATA_TESTS = (
    ("stg_orders", "order_id", "unique"),
    ("stg_orders", "order_id", "not_null"),
    ("stg_orders", "user_id", "not_null"),
    ("stg_orders", "amount", "not_null"),
    ("stg_orders", "status", "accepted_values"),
    ("stg_sessions", "session_id", "unique"),
    ("stg_sessions", "session_id", "not_null"),
    ("stg_sessions", "user_id", "not_null"),
    ("stg_inventory", "event_id", "unique"),
    ("stg_inventory", "event_id", "not_null"),
    ("stg_inventory", "product_id", "not_null"),
    ("fact_orders", "order_id", "unique"),
    ("fact_orders", "order_id", "not_null"),
    ("dim_products", "product_id", "unique"),
    ("dim_products", "product_id", "not_null"),
    ("dim_users", "user_id", "unique"),
    ("dim_users", "user_id", "not_null"),
)


def run_data_tests(models: dict[str, DataFrame], tests=DATA_TESTS) -> DataFrame:
    """Failure count per test: ``(model, column_name, test, failures, passed)``.

    The not-null and allowed-value tests of one model share a single
    aggregation; each uniqueness test needs its own grouping by the column.
    """
    by_model: dict[str, list[tuple[str, str]]] = {}
    for model, column, test in tests:
        if test not in ("unique", "not_null", "accepted_values"):
            raise ValueError(f"unknown data test {test!r}")
        by_model.setdefault(model, []).append((column, test))
    frames = []
    for model, items in by_model.items():
        df = models[model]
        simple = [(c, t) for c, t in items if t != "unique"]
        if simple:
            aggs = []
            for column, test in simple:
                c = F.col(column)
                if test == "not_null":
                    aggs.append(F.count_if(c.isNull()))
                else:
                    outside = c.isNotNull() & ~c.isin(list(ORDERS.allowed_values))
                    aggs.append(F.count_distinct(F.when(outside, c)))
            counts = df.agg(*[a.alias(f"_t{i}") for i, a in enumerate(aggs)])
            entries = F.array(
                *[
                    F.struct(
                        F.lit(column).alias("column_name"),
                        F.lit(test).alias("test"),
                        F.col(f"_t{i}").cast("long").alias("failures"),
                    )
                    for i, (column, test) in enumerate(simple)
                ]
            )
            frames.append(
                counts.select(F.explode(entries).alias("_e")).select(F.lit(model).alias("model"), "_e.*")
            )
        for column, test in items:
            if test == "unique":
                frames.append(
                    unique_failures(df, column).select(
                        F.lit(model).alias("model"),
                        F.lit(column).alias("column_name"),
                        F.lit("unique").alias("test"),
                        F.col("failures").cast("long").alias("failures"),
                    )
                )
    return _union(frames).withColumn("passed", F.col("failures") == 0)


def models_from_source(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The staging views and marts built lazily from the raw tables."""
    use_utc(spark)
    orders = staged(spark, source_dir, ORDERS)
    sessions = staged(spark, source_dir, SESSIONS)
    return {
        "stg_orders": orders,
        "stg_sessions": sessions,
        "stg_inventory": staged(spark, source_dir, INVENTORY),
        "fact_orders": build_fact_orders(orders),
        "dim_products": build_dim_products(orders),
        "dim_users": build_dim_users(orders, sessions),
    }


def data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the seventeen declared data tests on staging views and marts."""
    return run_data_tests(models_from_source(spark, source_dir))


def check_unique_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness check of each raw table's id column."""
    return _union(
        [check_unique(read_bronze(spark, source_dir, f), f.key, f.bronze_table) for f in FEEDS.values()]
    )


def check_not_null_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null check of ``orders_bronze.user_id``: the raw rows without a user."""
    return check_not_null(read_bronze(spark, source_dir, ORDERS), "user_id")


def check_accepted_values_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow-list check of status, device and action in the raw tables."""
    return _union(
        [
            check_accepted_values(
                read_bronze(spark, source_dir, f), f.allowed_column, f.allowed_values, f.bronze_table
            )
            for f in FEEDS.values()
        ]
    )


def raw_table_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column count and column list of each raw table."""
    frames = []
    for f in FEEDS.values():
        df = read_bronze(spark, source_dir, f)
        names = df.columns
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(f.name).alias("table"),
                "row_count",
                F.lit(len(names)).cast("int").alias("column_count"),
                F.lit(", ".join(names)).alias("schema"),
            )
        )
    return _union(frames)


def latest_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently ingested rows with their rank; ties by offset, then partition, descending."""
    order = [F.desc("ingestion_timestamp"), F.desc("kafka_offset"), F.desc("kafka_partition")]
    top = df.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns)


def latest_ingested_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most recently ingested raw orders, ranked 1 to 10."""
    return latest_rows(read_bronze(spark, source_dir, ORDERS), 10)


def duplicate_summary(raw: DataFrame, feed: Feed) -> DataFrame:
    """Harmless versus conflicting repeats of the ids of one raw table."""
    key = F.col(feed.key)
    payload = F.struct(*feed.payload_columns)
    # Rows without an id form one group here and are only counted.
    per_id = raw.groupBy(key.alias("_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("kafka_partition", "kafka_offset")).alias("positions"),
        F.count_distinct(payload).alias("payloads"),
    )
    has_id = F.col("_id").isNotNull()
    repeated = has_id & (F.col("rows") > 1)
    return per_id.agg(
        F.lit(feed.name).alias("feed"),
        F.count_if(has_id).alias("ids"),
        F.count_if(repeated).alias("repeated_ids"),
        F.count_if(repeated & (F.col("positions") == 1)).alias("same_position"),
        F.count_if(repeated & (F.col("positions") > 1) & (F.col("payloads") == 1)).alias(
            "identical_payload"
        ),
        F.count_if(repeated & (F.col("positions") > 1) & (F.col("payloads") > 1)).alias(
            "conflicting"
        ),
        F.coalesce(F.sum(F.when(~has_id, F.col("rows"))), F.lit(0)).cast("long").alias("null_id_rows"),
    )


def duplicate_message_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed, ids repeated harmlessly (same position or same payload) versus conflicting."""
    return _union([duplicate_summary(read_bronze(spark, source_dir, f), f) for f in FEEDS.values()])


def reingested(raw: DataFrame, feed: Feed) -> DataFrame:
    """Source positions held by more than one raw row, with their ingestion times."""
    return (
        raw.groupBy("kafka_partition", "kafka_offset")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("ingestion_timestamp").alias("ingestions"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
        .filter("copies > 1")
        .select(F.lit(feed.name).alias("feed"), "*")
    )


def reingested_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows ingested more than once from the same source position."""
    return _union([reingested(read_bronze(spark, source_dir, f), f) for f in FEEDS.values()])


def time_parse_summary(raw: DataFrame, feed: Feed) -> DataFrame:
    """How much of one raw table's event-time text parses, and the parsed range."""
    text = F.col("timestamp")
    ts = parse_event_time(text)
    return raw.agg(
        F.lit(feed.name).alias("feed"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(text.isNotNull() & ts.isNull()).alias("unparseable"),
        F.count_if(ts.isNotNull() & event_time_has_zone(text)).alias("with_offset"),
        F.count_if(ts.isNotNull() & ~event_time_has_zone(text)).alias("parsed"),
        F.min(ts).alias("earliest"),
        F.max(ts).alias("latest"),
    )


def event_time_parse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: event-time text that is missing, unreadable, zoned or plain, and its range."""
    use_utc(spark)
    return _union([time_parse_summary(read_bronze(spark, source_dir, f), f) for f in FEEDS.values()])


def rule_breaks(feed: Feed) -> dict[str, Column]:
    """Per-row conditions for each cleaning rule, checked without dedup."""
    others = [F.col(c).isNull() for c, _ in feed.required if c != feed.key]
    allowed = F.col(feed.allowed_column).isin(list(feed.allowed_values))
    text = F.col("timestamp")
    return {
        "null_key": F.col(feed.key).isNull(),
        "null_required": reduce(lambda a, b: a | b, others),
        "not_positive": F.col(feed.positive).isNotNull() & ~(F.col(feed.positive) > 0),
        "not_allowed": F.coalesce(~allowed, F.lit(True)),
        "bad_time": text.isNotNull() & parse_event_time(text).isNull(),
    }


def quality_by_day(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rule breaks per ingestion day of one raw table."""
    breaks = rule_breaks(feed)
    any_break = reduce(lambda a, b: a | b, breaks.values())
    agg = raw.groupBy(utc_date("ingestion_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(cond).alias(name) for name, cond in breaks.items()],
        F.count_if(~any_break).alias("_clean"),
    )
    return agg.select(
        F.lit(feed.name).alias("feed"),
        "day",
        "rows",
        *breaks.keys(),
        (F.col("_clean") / F.col("rows")).alias("clean_share"),
    )


def daily_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and ingestion day, how many raw rows break each cleaning rule."""
    use_utc(spark)
    return _union([quality_by_day(read_bronze(spark, source_dir, f), f) for f in FEEDS.values()])


def _seconds_between(later: Column, earlier: Column) -> Column:
    # Exact difference in microseconds, as fractional seconds.
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)


def lateness_by_event_day(raw: DataFrame, feed: Feed) -> DataFrame:
    """Arrival lag of the clean events of one feed, per event day."""
    survivors = validate(dedup_by_position(raw, feed), feed)
    timed = survivors.select(
        parse_event_time("timestamp").alias("ts"), "ingestion_timestamp"
    ).filter(F.col("ts").isNotNull())
    lag_us = F.unix_micros("ingestion_timestamp") - F.unix_micros("ts")
    return timed.groupBy(utc_date("ts").alias("event_day")).agg(
        F.lit(feed.name).alias("feed"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_us > 3600 * 1_000_000).alias("late_1h"),
        F.count_if(lag_us > 86400 * 1_000_000).alias("late_1d"),
        F.count_if(lag_us < 0).alias("early"),
        F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    ).select("feed", "event_day", "events", "late_1h", "late_1d", "early", "max_lag_seconds")


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and event day: clean events that arrived over an hour or a day late, or early."""
    use_utc(spark)
    return _union([lateness_by_event_day(read_bronze(spark, source_dir, f), f) for f in FEEDS.values()])


def positions(raw: DataFrame) -> DataFrame:
    """Distinct source positions of a raw table with their row counts."""
    return raw.groupBy(
        F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")
    ).agg(F.count(F.lit(1)).alias("raw_copies"))


def freshness(raw: DataFrame, topic: DataFrame, feed: Feed, as_of: str) -> DataFrame:
    """How current one raw table is against its topic (one row of scalar subqueries)."""
    cutoff = F.to_timestamp(F.lit(as_of))
    ts = parse_event_time("timestamp")
    last_ingested = raw.agg(F.max("ingestion_timestamp")).scalar()
    last_event = raw.agg(F.max(F.when(ts <= cutoff, ts))).scalar()
    last_message = topic.agg(F.max("timestamp")).scalar()
    pending = unseen_messages(raw, topic).agg(F.count(F.lit(1))).scalar()
    lag = F.floor(_seconds_between(last_message, last_ingested))
    return raw.sparkSession.range(1).select(
        F.lit(feed.name).alias("feed"),
        last_ingested.alias("last_ingested"),
        last_event.alias("last_event"),
        last_message.alias("last_message"),
        F.greatest(lag, F.lit(0)).cast("long").alias("ingest_lag_seconds"),
        pending.alias("pending_messages"),
        F.coalesce(lag > 3600, F.lit(False)).alias("stale"),
    )


def freshness_check(
    spark: SparkSession, source_dir: str, as_of: str = "2026-07-01T00:00:00Z"
) -> DataFrame:
    """Per raw table: latest ingestion, latest event, latest message, lag and pending messages."""
    use_utc(spark)
    return _union(
        [
            freshness(read_bronze(spark, source_dir, f), read_topic(spark, source_dir, f), f, as_of)
            for f in FEEDS.values()
        ]
    )


def offset_gaps(raw: DataFrame, topic: DataFrame, feed: Feed) -> DataFrame:
    """Per partition: topic messages missing from the raw table, doubled positions, raw extent."""
    cutoff = raw.agg(F.max("ingestion_timestamp")).scalar()
    held = positions(raw)
    considered = F.coalesce(F.col("timestamp") <= cutoff, F.lit(False))
    topic_side = (
        topic.select("partition", "offset", considered.alias("_due"))
        .join(held.select("partition", "offset", F.lit(True).alias("_held")), ["partition", "offset"], "left")
        .groupBy("partition")
        .agg(
            F.count_if("_due").alias("topic_messages"),
            F.count_if(F.col("_due") & F.col("_held").isNull()).alias("missing"),
        )
    )
    raw_side = held.groupBy("partition").agg(
        F.count_if(F.col("raw_copies") > 1).alias("doubled"),
        F.max("offset").alias("max_raw_offset"),
        F.sum("raw_copies").alias("raw_rows"),
    )
    return topic_side.join(raw_side, "partition", "full").select(
        F.lit(feed.name).alias("feed"),
        F.col("partition").cast("int"),
        F.coalesce("topic_messages", F.lit(0)).cast("long").alias("topic_messages"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("doubled", F.lit(0)).cast("long").alias("doubled"),
        "max_raw_offset",
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
    )


def offset_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and partition: missing, doubled and extra positions of the raw tables."""
    return _union(
        [
            offset_gaps(read_bronze(spark, source_dir, f), read_topic(spark, source_dir, f), f)
            for f in FEEDS.values()
        ]
    )


# Expected-result SQL (DuckDB) over the raw table views.
_FEED_IDS = (("orders", "order_id", "status"), ("sessions", "session_id", "device"), ("inventory", "event_id", "action"))

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{f}_bronze' AS table_name, CAST({k} AS VARCHAR) AS value, count(*) AS n "
    f"FROM {f}_bronze WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for f, k, _ in _FEED_IDS
)

CHECK_NOT_NULL_SQL = "SELECT * FROM orders_bronze WHERE user_id IS NULL"

CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{FEEDS[f].bronze_table}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS n "
    f"FROM {FEEDS[f].bronze_table} WHERE {c} IS NOT NULL AND {c} NOT IN ("
    + ", ".join(f"'{v}'" for v in FEEDS[f].allowed_values)
    + f") GROUP BY {c}"
    for f, _, c in _FEED_IDS
)

RAW_TABLE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS \"table\", (SELECT count(*) FROM {f}_bronze) AS row_count, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{f}_bronze') AS column_count, "
    f"(SELECT string_agg(column_name, ', ' ORDER BY ordinal_position) FROM information_schema.columns "
    f"WHERE table_name = '{f}_bronze') AS schema"
    for f, _, _ in _FEED_IDS
)

LATEST_INGESTED_ORDERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY ingestion_timestamp DESC, kafka_offset DESC, "
    "kafka_partition DESC) AS INTEGER) AS rank, * FROM orders_bronze "
    "ORDER BY ingestion_timestamp DESC, kafka_offset DESC, kafka_partition DESC LIMIT 10"
)

REINGESTED_MESSAGES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, kafka_partition, kafka_offset, count(*) AS copies, "
    f"count(DISTINCT ingestion_timestamp) AS ingestions, min(ingestion_timestamp) AS first_ingested, "
    f"max(ingestion_timestamp) AS last_ingested FROM {f}_bronze "
    f"GROUP BY kafka_partition, kafka_offset HAVING count(*) > 1"
    for f, _, _ in _FEED_IDS
)


def _duplicate_sql(feed: Feed) -> str:
    payload = ", ".join(feed.payload_columns)
    return (
        f"SELECT '{feed.name}' AS feed, count_if(k IS NOT NULL) AS ids, "
        f"count_if(k IS NOT NULL AND rows > 1) AS repeated_ids, "
        f"count_if(k IS NOT NULL AND rows > 1 AND positions = 1) AS same_position, "
        f"count_if(k IS NOT NULL AND rows > 1 AND positions > 1 AND payloads = 1) AS identical_payload, "
        f"count_if(k IS NOT NULL AND rows > 1 AND positions > 1 AND payloads > 1) AS conflicting, "
        f"CAST(coalesce(sum(rows) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_id_rows FROM ("
        f"SELECT {feed.key} AS k, count(*) AS rows, "
        f"count(DISTINCT (kafka_partition, kafka_offset)) AS positions, "
        f"count(DISTINCT ({payload})) AS payloads FROM {feed.bronze_table} GROUP BY {feed.key})"
    )


DUPLICATE_MESSAGE_REPORT_SQL = " UNION ALL ".join(_duplicate_sql(f) for f in FEEDS.values())


def _data_tests_sql() -> str:
    from shoplake.plans.marts import (
        DIM_PRODUCTS_SQL,
        DIM_USERS_SQL,
        FACT_ORDERS_SQL,
        STG_INVENTORY_SQL,
        STG_ORDERS_SQL,
        STG_SESSIONS_SQL,
    )

    models = {
        "stg_orders": STG_ORDERS_SQL,
        "stg_sessions": STG_SESSIONS_SQL,
        "stg_inventory": STG_INVENTORY_SQL,
        "fact_orders": FACT_ORDERS_SQL,
        "dim_products": DIM_PRODUCTS_SQL,
        "dim_users": DIM_USERS_SQL,
    }
    allowed = ", ".join(f"'{v}'" for v in ORDERS.allowed_values)
    parts = []
    for model, column, test in DATA_TESTS:
        src = f"({models[model]})"
        if test == "unique":
            failures = f"(SELECT count(*) FROM (SELECT {column} FROM {src} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1))"
        elif test == "not_null":
            failures = f"(SELECT count(*) FROM {src} WHERE {column} IS NULL)"
        else:
            failures = f"(SELECT count(DISTINCT {column}) FROM {src} WHERE {column} IS NOT NULL AND {column} NOT IN ({allowed}))"
        parts.append(
            f"SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test, "
            f"CAST({failures} AS BIGINT) AS failures, {failures} = 0 AS passed"
        )
    return " UNION ALL ".join(parts)


DATA_TESTS_SQL = _data_tests_sql()


def _expected_report_sql() -> dict[str, str]:
    from shoplake.plans.silver import EVENT_TIME_SQL, survivors_sql

    ts = EVENT_TIME_SQL
    zone = r"regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$')"
    out: dict[str, str] = {}
    out["event_time_parse_report"] = " UNION ALL ".join(
        f"SELECT '{f.name}' AS feed, count(*) AS raw_rows, count_if(timestamp IS NULL) AS null_text, "
        f"count_if(timestamp IS NOT NULL AND t IS NULL) AS unparseable, "
        f"count_if(t IS NOT NULL AND {zone}) AS with_offset, "
        f"count_if(t IS NOT NULL AND NOT {zone}) AS parsed, min(t) AS earliest, max(t) AS latest "
        f"FROM (SELECT timestamp, {ts} AS t FROM {f.bronze_table})"
        for f in FEEDS.values()
    )

    def breaks(f: Feed) -> dict[str, str]:
        others = " OR ".join(f"{c} IS NULL" for c, _ in f.required if c != f.key)
        allowed = ", ".join(f"'{v}'" for v in f.allowed_values)
        return {
            "null_key": f"{f.key} IS NULL",
            "null_required": f"({others})",
            "not_positive": f"({f.positive} IS NOT NULL AND NOT ({f.positive} > 0))",
            "not_allowed": f"({f.allowed_column} IS NULL OR {f.allowed_column} NOT IN ({allowed}))",
            "bad_time": f"(timestamp IS NOT NULL AND ({ts}) IS NULL)",
        }

    parts = []
    for f in FEEDS.values():
        b = breaks(f)
        counts = ", ".join(f"count_if({cond}) AS {name}" for name, cond in b.items())
        clean = " OR ".join(b.values())
        parts.append(
            f"SELECT '{f.name}' AS feed, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, "
            f"count(*) AS rows, {counts}, count_if(NOT ({clean})) / count(*) AS clean_share "
            f"FROM {f.bronze_table} GROUP BY 2"
        )
    out["daily_quality_scorecard"] = " UNION ALL ".join(parts)
    out["late_arrival_report"] = " UNION ALL ".join(
        f"SELECT '{f.name}' AS feed, CAST(t AS DATE) AS event_day, count(*) AS events, "
        f"count_if(lag > 3600000000) AS late_1h, count_if(lag > 86400000000) AS late_1d, "
        f"count_if(lag < 0) AS early, CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds "
        f"FROM (SELECT t, epoch_us(ingestion_timestamp) - epoch_us(t) AS lag FROM ({survivors_sql(f)}) "
        f"WHERE t IS NOT NULL) GROUP BY 2"
        for f in FEEDS.values()
    )
    gap_parts = []
    for f in FEEDS.values():
        gap_parts.append(
            f"SELECT '{f.name}' AS feed, CAST(coalesce(t.partition, r.partition) AS INTEGER) AS partition, "
            f"coalesce(t.topic_messages, 0) AS topic_messages, coalesce(t.missing, 0) AS missing, "
            f"coalesce(r.doubled, 0) AS doubled, r.max_raw_offset, coalesce(r.raw_rows, 0) AS raw_rows FROM ("
            f"SELECT m.partition, count_if(due) AS topic_messages, count_if(due AND h.partition IS NULL) AS missing "
            f"FROM (SELECT partition, \"offset\", timestamp <= (SELECT max(ingestion_timestamp) FROM {f.bronze_table}) AS due "
            f"FROM {f.topic_table}) m LEFT JOIN (SELECT DISTINCT kafka_partition AS partition, kafka_offset AS \"offset\" "
            f"FROM {f.bronze_table}) h ON m.partition = h.partition AND m.\"offset\" = h.\"offset\" "
            f"GROUP BY m.partition) t "
            f"FULL OUTER JOIN (SELECT partition, count_if(copies > 1) AS doubled, max(\"offset\") AS max_raw_offset, "
            f"CAST(sum(copies) AS BIGINT) AS raw_rows FROM (SELECT kafka_partition AS partition, kafka_offset AS \"offset\", "
            f"count(*) AS copies FROM {f.bronze_table} GROUP BY 1, 2) GROUP BY partition) r ON t.partition = r.partition"
        )
    out["offset_gap_report"] = " UNION ALL ".join(gap_parts)
    fresh = []
    for f in FEEDS.values():
        fresh.append(
            f"SELECT '{f.name}' AS feed, li AS last_ingested, le AS last_event, lm AS last_message, "
            f"CAST(greatest(floor((epoch_us(lm) - epoch_us(li)) / 1000000), 0) AS BIGINT) AS ingest_lag_seconds, "
            f"pending AS pending_messages, coalesce(floor((epoch_us(lm) - epoch_us(li)) / 1000000) > 3600, false) AS stale "
            f"FROM (SELECT (SELECT max(ingestion_timestamp) FROM {f.bronze_table}) AS li, "
            f"(SELECT max(t) FROM (SELECT {ts} AS t FROM {f.bronze_table}) WHERE t <= TIMESTAMP '2026-07-01 00:00:00') AS le, "
            f"(SELECT max(timestamp) FROM {f.topic_table}) AS lm, "
            f"(SELECT count(*) FROM {f.topic_table} m WHERE NOT EXISTS (SELECT 1 FROM {f.bronze_table} b "
            f"WHERE b.kafka_partition = m.partition AND b.kafka_offset = m.\"offset\")) AS pending)"
        )
    out["freshness_check"] = " UNION ALL ".join(fresh)
    return out


_EXPECTED_REPORTS = _expected_report_sql()
EVENT_TIME_PARSE_REPORT_SQL = _EXPECTED_REPORTS["event_time_parse_report"]
DAILY_QUALITY_SCORECARD_SQL = _EXPECTED_REPORTS["daily_quality_scorecard"]
LATE_ARRIVAL_REPORT_SQL = _EXPECTED_REPORTS["late_arrival_report"]
OFFSET_GAP_REPORT_SQL = _EXPECTED_REPORTS["offset_gap_report"]
FRESHNESS_CHECK_SQL = _EXPECTED_REPORTS["freshness_check"]
