"""Behaviour jobs against DuckDB SQL over the real tables, and hand-made rows for their edges."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skein.operators import activity, behaviour
from skein.plans import behaviour as jobs
from tests.oracle import assert_same

JOBS = [
    "session_gap_sessions", "session_funnel", "weekly_retention", "activity_log_repair", "purchase_totals", "session_totals",
    "event_transitions", "buyer_scores",
]
SCHEMA = "event_id long, user_id long, session_id string, event_type string, timestamp string, amount double"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, data_root, name, tables):
    folder = f"{data_root}/{tables}"
    if not os.path.exists(folder):
        pytest.skip(f"no tables in {folder}")
    assert_same(getattr(jobs, name)(spark, folder), getattr(jobs, name.upper() + "_SQL"), folder)


def _events(spark, rows):
    """Made-up events of ``(user, session, type, time on 1 January 2024)``."""
    whole = [(k, u, s, t, f"01-Jan-2024 {at}" if at else None, None) for k, (u, s, t, at) in enumerate(rows)]
    return activity.parse_event_time(spark.createDataFrame(whole, SCHEMA))


def test_sessions_split_after_more_than_the_gap(spark):
    rows = [
        (1, "a", "view", "00:00"), (1, "a", "view", "00:30"), (1, "b", "view", "01:00"), (1, "b", "view", "01:00"),
        (1, "c", "view", "01:31"), (1, "d", "view", "02:02"), (1, None, "view", "02:10"),
        (2, "c", "view", "23:00"), (2, "a", "view", "23:40"), (2, "a", "view", None), (None, "a", "view", "23:40"),
        (3, "e", "view", "05:50"), (3, "e", "view", "06:15"), (3, "e", "view", "08:00"),
    ]
    got = behaviour.gap_sessions(_events(spark, rows)).collect()
    clock = lambda t: t.strftime("%H:%M")
    assert sorted((r[0], clock(r[1]), clock(r[2]), *r[3:]) for r in got) == [
        (1, "00:00", "01:00", 4, 2, False),
        (1, "01:31", "01:31", 1, 1, True),
        (1, "02:02", "02:10", 2, 1, False),
        (2, "23:00", "23:00", 1, 1, True),
        (2, "23:40", "23:40", 1, 1, True),
        (3, "05:50", "06:15", 2, 1, False),
        (3, "08:00", "08:00", 1, 1, False),
    ]


def test_funnel_needs_steps_in_order(spark):
    rows = [
        # The cart before the view doesn't count, the one after does.
        (1, "a", "add_to_cart", "08:00"), (1, "a", "view", "09:00"), (1, "a", "add_to_cart", "10:00"), (1, "a", "purchase", "10:00"),
        # The purchase lies between the early cart and the one that counts.
        (1, "b", "add_to_cart", "08:00"), (1, "b", "view", "09:00"), (1, "b", "purchase", "09:30"), (1, "b", "add_to_cart", "10:00"),
        (1, "c", "purchase", "08:00"), (2, "a", "view", "08:00"), (2, "a", "View", "07:00"), (2, None, "view", "08:00"),
    ]
    got = behaviour.session_funnel(_events(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 1), 4, 3, 2, 1)]


def test_repair_reads_other_layouts_and_drops_copies(spark, tmp_path):
    same = ["5-JAN-2024 09:07", " 05-Jan-2024 09:07 ", "2024-01-05 09:07:00"]
    bad = ["30-Feb-2024 09:07", "05-Jan-2024 24:07", "05.01.2024 09:07", "", None]
    rows = [(1, 1, None, " View\t", t, None) for t in same] + [(1, 1, None, "view", same[0] + ":30", None)]
    rows += [(2, 1, None, "view", t, None) for t in bad]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/activity_log.parquet")
    got = jobs.activity_log_repair(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r["event_id"], r["event_type"], str(r["event_time"])) for r in got) == [
        (1, "view", "2024-01-05 09:07:00"), (1, "view", "2024-01-05 09:07:30"),
    ]
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert sorted(r["timestamp"] or "-" for r in quarantined) == sorted(t or "-" for t in bad)


def test_means_round_halves_away_from_zero(spark):
    rows = [(1, 1, "a", "purchase", None, x) for x in (0.01, 0.02, None)] + [(None, 1, "a", "purchase ", None, 5.0)]
    assert tuple(behaviour.rounded_purchase_totals(spark.createDataFrame(rows, SCHEMA)).first()) == (3, 0.03, 0.02)
    minus = [(1, 1, "a", "purchase", None, x) for x in (-0.01, -0.02)]
    assert behaviour.rounded_purchase_totals(spark.createDataFrame(minus, SCHEMA)).first()[2] == -0.02
    none = behaviour.rounded_purchase_totals(spark.createDataFrame([], SCHEMA)).first()
    assert tuple(none) == (0, None, None)


def test_transitions_cross_hours_and_ignore_copies(spark):
    rows = [
        (1, "a", "view", "00:10"), (1, "a", "view", "00:59"), (1, "a", "purchase", "03:00"), (1, "a", "view", None),
        (2, "a", "view", "00:10"), (None, "a", "view", "00:10"), (2, None, "view", "00:10"),
    ]
    events = _events(spark, rows)
    got = {tuple(r) for r in behaviour.event_transitions(events.unionByName(events)).collect()}
    assert got == {
        (None, "view", 2, 1.0), ("view", "view", 1, 1 / 3), ("view", "purchase", 1, 1 / 3), ("view", None, 1, 1 / 3),
        ("purchase", None, 1, 1.0),
    }
    assert behaviour.event_transitions(events.limit(0)).count() == 0


def test_equal_buyers_share_a_score(spark):
    times = {1: ["01:00"], 2: ["01:00", "02:00"], 3: ["05:00"], 4: ["03:00"] * 3, 5: ["04:00"], 6: ["04:00"], 7: [None]}
    events = _events(spark, [(user, "s", "purchase", at) for user, all_times in times.items() for at in all_times])
    scores = {r[0]: tuple(r)[2:] for r in behaviour.buyer_scores(events).collect()}
    assert scores == {
        1: (1, 0.0, 1, 1, 1), 2: (2, 0.0, 1, 4, 1), 3: (1, 0.0, 5, 1, 1), 4: (3, 0.0, 2, 5, 1), 5: (1, 0.0, 3, 1, 1), 6: (1, 0.0, 3, 1, 1),
    }
    assert behaviour.buyer_scores(events.limit(0)).count() == 0
