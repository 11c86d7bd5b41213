"""Live visits equal the visits of the whole topic, however it is cut into runs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shoplake.feeds import SESSIONS
from shoplake.functions import parse_event_time
from shoplake.operators.cleaning import is_valid
from shoplake.sources import read_topic
from shoplake.streaming.ingest import decode_envelopes
from shoplake.streaming.live import live_root
from shoplake.streaming.visits import GROUPS, stream_user_visits
from tests.conftest import data_dir
from tests.test_live_streams import _envelopes


def visits_of(views):
    """Visits of (user, time, duration) views, found by walking through each user's times."""
    by_user = defaultdict(list)
    for user, time, duration in views:
        by_user[user].append((time, duration))
    out = []
    for user, seen in by_user.items():
        visit = []
        for time, duration in sorted(seen) + [(dt.datetime.max, 0)]:
            if visit and time - visit[-1][0] >= dt.timedelta(seconds=1800):
                out.append((user, visit[0][0], visit[-1][0] + dt.timedelta(seconds=1800), len(visit), sum(d for _, d in visit)))
                visit = []
            visit.append((time, duration))
    return sorted(out)


def expected(spark, source):
    rows = decode_envelopes(read_topic(spark, source, SESSIONS), SESSIONS).withColumn("event_time", parse_event_time("timestamp"))
    kept = rows.where(is_valid(SESSIONS) & F.col("event_time").isNotNull()).dropDuplicates(["user_id", "session_id", "duration_seconds", "timestamp"])
    return visits_of(map(tuple, kept.select("user_id", "event_time", "duration_seconds").collect()))


def test_visits_of_the_whole_topic(spark):
    source = data_dir("sf0.01")
    want = expected(spark, source)
    assert len(want) > 50
    assert sorted(map(tuple, stream_user_visits(spark, source).collect())) == want
    assert sorted(map(tuple, stream_user_visits(spark, source).collect())) == want  # a second run finds nothing new


def test_visits_do_not_depend_on_runs_and_order(spark, scratch_dir):
    # Made-up views of three users, some repeated, one dated in the future, dealt to three runs in random order.
    draw = random.Random(3)
    views = []
    for i in range(120):
        at = dt.datetime(2026, 5, 1) + dt.timedelta(seconds=draw.choice([0, 0, 86_400]) + 60 * draw.randrange(600))
        views.append({"session_id": f"s{i}", "user_id": f"u{i % 3}", "page_viewed": "home", "duration_seconds": 1 + i % 7, "device": "mobile", "timestamp": at.isoformat()})
    views.append(views[0] | {"session_id": "ahead", "timestamp": "2027-05-01T00:00:00"})
    # Exactly half an hour apart: two visits.
    views += [views[0] | {"session_id": f"edge{i}", "user_id": "edge", "timestamp": f"2026-05-01T0{i}:{m}:00"} for i, m in ((1, "00"), (1, "30"))]
    draw.shuffle(views)
    messages = [(i, "2026-05-03T00:00:00", view) for i, view in enumerate(views + views[:20])]
    topic = f"{scratch_dir}/sessions_topic.parquet"
    for part in range(3):
        _envelopes(spark, topic, *messages[part::3])
        got = sorted(map(tuple, stream_user_visits(spark, scratch_dir).collect()))
    assert got == expected(spark, scratch_dir)


def test_a_visit_closes_once_its_allowance_is_over(spark, scratch_dir):
    # Made-up views; the second arrives weeks after the first, so the first's visit closes in the stream.
    view = {"session_id": "a", "user_id": "u", "page_viewed": "home", "duration_seconds": 5, "device": "mobile", "timestamp": "2026-05-01T10:00:00"}
    later = view | {"session_id": "b", "timestamp": "2026-07-01T10:00:00"}
    topic = f"{scratch_dir}/sessions_topic.parquet"
    for number, at, what in ((0, "2026-05-01T10:00:01", view), (1, "2026-07-01T10:00:01", later), (2, "2026-07-01T10:20:00", later | {"session_id": "c", "timestamp": "2026-07-01T10:20:00"})):
        _envelopes(spark, topic, (number, at, what))
        rows = stream_user_visits(spark, scratch_dir).collect()
    assert sorted((r.visit_start.month, r.page_views) for r in rows) == [(5, 1), (7, 2)]
    assert spark.read.parquet(f"{live_root(spark, scratch_dir)}/user_visits").count() == 1


def test_state_has_a_row_for_a_group_of_users_not_for_each(spark, scratch_dir):
    # Made-up views of 3000 users, two each: one visit for even users, two for odd ones.
    view = {"page_viewed": "home", "duration_seconds": 5, "device": "mobile"}
    rows = [
        view | {"session_id": f"s{i}-{n}", "user_id": f"u{i}", "timestamp": f"2026-05-01T10:{n * (20 + i % 2 * 10):02}:00"}
        for i in range(3000)
        for n in range(2)
    ]
    _envelopes(spark, f"{scratch_dir}/sessions_topic.parquet", *[(i, "2026-05-01T12:00:00", row) for i, row in enumerate(rows)])
    got = Counter(r.page_views for r in stream_user_visits(spark, scratch_dir).collect())
    assert got == {2: 1500, 1: 3000}
    checkpoint = f"{live_root(spark, scratch_dir)}/_checkpoints/user_visits"
    operators = spark.read.format("state-metadata").load(checkpoint)
    number = operators.where("operatorName = 'applyInPandasWithState'").first()["operatorId"]
    assert spark.read.format("statestore").option("operatorId", number).load(checkpoint).count() <= GROUPS
