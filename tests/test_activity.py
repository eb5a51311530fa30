"""Activity jobs against DuckDB SQL over the real tables, plus hand-built edge cases."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from skein.functions.event_time import event_time
from skein.operators import activity as ops
from skein.plans import activity as jobs
from tests.oracle import assert_same

ORACLE_JOBS = [
    "parse_event_time", "activity_timestamp_rejects", "purchase_events", "daily_activity", "unique_users",
    "sessions_per_user", "events_per_session", "sessions_fewest_events", "session_durations", "activity_report",
    "daily_purchases", "event_type_daily_mix", "user_activity_profile", "session_summary", "top_spenders",
    "longest_sessions", "shared_session_ids", "duplicate_event_ids", "activity_quality_summary",
    "new_users_per_day", "hourly_activity", "weekly_active_users", "purchase_conversion_by_day",
    "session_length_histogram", "activity_log_ingest",
]


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_matches_sql(spark, data_root, name):
    tables = data_root.rstrip("/") + "/sf0.01"
    assert_same(getattr(jobs, name)(spark, tables), getattr(jobs, name.upper() + "_SQL"), tables)


# Made-up rows covering shared session ids, NULL ids, a NULL session and type variants.
EDGE_ROWS = [
    (1, 1, "a", "view", "31-Dec-2023 23:50", 99.0),
    (2, 1, "a", "purchase", "01-Jan-2024 00:10", 10.0),
    (3, 1, "b", "purchase", "01-Jan-2024 09:00", None),
    (4, 2, "a", "purchase", "01-Jan-2024 09:00", 5.0),
    (None, 2, "a", "purchase", "01-Jan-2024 09:05", 5.0),
    (4, 3, None, "Purchase", "02-Jan-2024 12:00", 70.0),
]
SCHEMA = "event_id long, user_id long, session_id string, event_type string, timestamp string, amount double"


@pytest.fixture()
def edge(spark):
    return ops.parse_event_time(spark.createDataFrame(EDGE_ROWS, SCHEMA))


def test_edge_daily_counts_skip_null_ids(edge):
    assert [r.total_events for r in ops.daily_activity(edge).collect()] == [1, 3, 1]


def test_edge_session_counts(spark, edge):
    assert ops.total_unique_sessions(edge).first()[0] == 3
    assert [r.unique_sessions_count for r in ops.sessions_per_user(edge).collect()] == [2, 1, 0]


def test_edge_purchases(edge):
    r = ops.purchase_totals(edge).first()
    assert (r.count_purchase_amount, r.sum_purchase_amount) == (3, 20.0)
    assert math.isclose(r.average_purchase_amount, 20 / 3)


def test_edge_durations(edge):
    got = [r.session_duration_seconds for r in ops.session_durations(edge).collect()]
    assert got == [1200, 0, 300, 0]
    assert ops.avg_session_duration(edge).first()[0] == 375.0


def test_events_per_session_ties_broken_by_keys(edge):
    rows = ops.events_per_session(edge).collect()
    assert [(r.user_id, r.session_id, r.count_events_in_session) for r in rows] == [
        (1, "b", 1), (2, "a", 1), (3, None, 1), (1, "a", 2)
    ]


@pytest.mark.parametrize(
    "text,ok",
    [
        ("05-Jan-2024 09:07", True), ("05-JAN-2024 09:07", True), ("05-jan-2024 09:07", True),
        ("5-Jan-2024 09:07", False), ("31-Feb-2024 09:07", False), ("05-Jan-2024 09:07:30", False),
        (" 05-Jan-2024 09:07 ", False), ("", False), ("2024-01-05 09:07", False), (None, False),
    ],
)
def test_event_time_shapes(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(F.date_format(event_time(F.col("t")), "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert (got == "2024-01-05 09:07:00") if ok else got is None


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        epoch = spark.createDataFrame([("05-Jan-2024 09:07",)], "t string").select(
            F.unix_timestamp(event_time(F.col("t")))
        ).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == 1704445620


def test_strict_parse_fails_on_malformed(spark):
    df = ops.parse_event_time(spark.createDataFrame([EDGE_ROWS[0][:4] + ("5-Jan-2024 09:07", 1.0)], SCHEMA), strict=True)
    with pytest.raises(Exception):
        df.collect()


def test_rejects_plus_ingest_cover_input(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/activity_log.parquet")
    first = jobs.ingest_activity(spark, raw, f"{scratch}/t", f"{scratch}/q").count()
    again = jobs.ingest_activity(spark, raw, f"{scratch}/t", f"{scratch}/q").count()
    assert first == again
    assert again + spark.read.parquet(f"{scratch}/q").count() == raw.count()


def _exact(sql, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW activity_log AS SELECT * FROM '{tables}/activity_log.parquet'")
    return con.execute(jobs.EVENTS_SQL + sql).fetchall()


def test_approx_unique_users_within_bound(spark, sf001):
    exact = dict(_exact("SELECT CAST(event_time AS DATE), count(DISTINCT user_id) FROM ev WHERE event_time IS NOT NULL GROUP BY 1", sf001))
    got = {r.date: r.users_estimate for r in jobs.approx_daily_unique_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_total_sessions_within_bound(spark, sf001):
    exact = _exact("SELECT count(DISTINCT session_id) FROM ev", sf001)[0][0]
    got = jobs.approx_total_unique_sessions(spark, sf001).first()[0]
    assert abs(got - exact) <= 0.02 * exact


def test_approx_duration_percentiles_rank_bound(spark, sf001):
    durations = sorted(
        r[0] for r in _exact("SELECT date_diff('second', min(event_time), max(event_time)) AS d FROM ev GROUP BY user_id, session_id HAVING d IS NOT NULL", sf001)
    )
    n = len(durations)
    r = jobs.approx_session_duration_percentiles(spark, sf001).first()
    for q, v in zip((0.5, 0.9, 0.99), (r.p50, r.p90, r.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, d in enumerate(durations) if d == v]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    assert r.p50 <= r.p90 <= r.p99


def test_approx_median_rank_bound(spark, sf001):
    rows = _exact("SELECT CAST(event_time AS DATE), list(amount ORDER BY amount) FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL AND amount IS NOT NULL GROUP BY 1", sf001)
    amounts = dict(rows)
    for r in jobs.approx_daily_purchase_median(spark, sf001).collect():
        values = amounts[r.date]
        assert r.purchases == len(values)
        target = math.ceil(len(values) / 2)
        ranks = [i + 1 for i, a in enumerate(values) if a == r.median_amount]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


def test_session_sample_is_whole_sessions_and_repeatable(spark, sf001):
    a = jobs.session_sample(spark, sf001)
    b = jobs.session_sample(spark, sf001)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    raw = spark.read.parquet(f"{sf001}/activity_log.parquet")
    keys = a.select("user_id", "session_id").distinct()
    whole = raw.join(keys, raw.user_id.eqNullSafe(keys.user_id) & raw.session_id.eqNullSafe(keys.session_id), "left_semi")
    assert whole.count() == a.count()
    n = raw.select("user_id", "session_id").distinct().count()
    chosen = keys.count()
    assert abs(chosen - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_plans_stay_in_the_jvm_and_push_filters(spark, sf001):
    plan = ops.daily_purchases(jobs._events(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
