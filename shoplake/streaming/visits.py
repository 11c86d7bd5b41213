"""Live user visits: page views of one user with less than half an hour between them.

The stream keeps the users' open visits as state.  A view that arrives late or out of
order extends the visit it belongs to, and joins two visits if it closes the gap
between them, so the order of arrival never shows in the result.  A visit closes, and
is written to the sink once, when nothing has arrived for it within the lateness
allowance.  The visits still open when the topic ends are read from the stream's state,
which stays as it is: if the topic goes on after all, they go on too.

Repeated messages are dropped first, spread over all tasks.  Users are dealt to a fixed
number of groups, since a call of Python for each user would cost far more than the
user's few views.  A group's views of a micro-batch pass through one task, a chunk at a
time; it holds the open visits only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplake.feeds import SESSIONS
from shoplake.session import use_utc
from shoplake.streaming.live import decoded_stream, live_root, qualified, without_repeats

GAP_SECONDS = 1800
#: Users are dealt to so many groups.  A checkpoint holds for one number only.
GROUPS = 1024
#: First and last view, number of views, their duration, and the last arrival; times in microseconds.
VISIT = ["user_id", "start", "last", "page_views", "total_duration", "arrived"]
VISIT_TYPE = "user_id string, " + ", ".join(f"{name} long" for name in VISIT[1:])
STATE_TYPE = "user_id array<string>, " + ", ".join(f"{name} array<long>" for name in VISIT[1:])


def join_visits(visits: Iterable[tuple], gap_seconds: int = GAP_SECONDS) -> list[tuple]:
    """The visits of some users, with those of a user joined that are less than ``gap_seconds`` apart."""
    joined: list[tuple] = []
    for user, start, last, views, duration, arrived in sorted(visits):
        if joined and user == joined[-1][0] and start - joined[-1][2] < gap_seconds * 1_000_000:
            _, begin, end, n, total, latest = joined.pop()
            joined.append((user, begin, max(end, last), n + views, total + duration, max(latest, arrived)))
        else:
            joined.append((user, start, last, views, duration, arrived))
    return joined


def _update_users(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a micro-batch's visits to the open ones of a group of users and emit those that close."""
    visits = [*zip(*state.get)] if state.exists else []
    if not state.hasTimedOut:
        for frame in frames:
            visits = join_visits(visits + [*frame[VISIT].itertuples(index=False, name=None)])
    now = state.getCurrentWatermarkMs()
    closed = [visit for visit in visits if visit[-1] // 1000 < now]
    still_open = [visit for visit in visits if visit[-1] // 1000 >= now]
    if still_open:
        users, *figures = zip(*still_open)
        state.update(([*users], *([int(x) for x in column] for column in figures)))
        state.setTimeoutTimestamp(int(min(visit[-1] for visit in still_open) // 1000 + 1))
    elif state.exists:
        state.remove()
    yield pd.DataFrame(closed, columns=VISIT)


def closing_visits(stream: DataFrame) -> DataFrame:
    """The visits of a stream of decoded page views, each when it closes."""
    views = without_repeats(qualified(stream, SESSIONS), ["user_id", "session_id", "duration_seconds", "timestamp"])
    time = F.unix_micros("event_time")
    single = views.select(
        "user_id",
        time.alias("start"),
        time.alias("last"),
        F.lit(1).cast("long").alias("page_views"),
        F.col("duration_seconds").cast("long").alias("total_duration"),
        F.unix_micros("arrival_time").alias("arrived"),
        "arrival_time",
    )
    dealt = single.withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)))
    return dealt.groupBy("users").applyInPandasWithState(
        _update_users, VISIT_TYPE, STATE_TYPE, "append", GroupStateTimeout.EventTimeTimeout
    )


def open_visits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The visits that a stopped stream holds open in the state of its last micro-batch."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    number = operators.where(F.col("operatorName") == "applyInPandasWithState").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", number).load(checkpoint)
    visits = F.arrays_zip(*[F.col(f"value.groupState.{name}").alias(name) for name in VISIT])
    return state.select(F.inline(visits))


def stream_user_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """All visits of the sessions topic: those that closed on the way and those that its end closes."""
    use_utc(spark)
    root = live_root(spark, source_dir)
    sink, checkpoint = f"{root}/user_visits", f"{root}/_checkpoints/user_visits"
    query = (
        closing_visits(decoded_stream(spark, source_dir, SESSIONS))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    visits = spark.read.schema(VISIT_TYPE).parquet(sink).unionByName(open_visits(spark, checkpoint))
    return visits.select(
        "user_id",
        F.timestamp_micros("start").alias("visit_start"),
        F.timestamp_micros(F.col("last") + GAP_SECONDS * 1_000_000).alias("visit_end"),
        "page_views",
        "total_duration",
    )
