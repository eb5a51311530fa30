"""Activity-log jobs: each takes ``(spark, tables_dir)``, reads ``activity_log`` and returns a DataFrame.

Beside each job sits the DuckDB SQL that states the same result over the raw table; the tests
run both and compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein import session as sess
from skein.operators import activity as ops
from skein.sources.activity import ACTIVITY_COLUMNS, load_activity_log


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess.prepare(spark)
    return ops.parse_event_time(load_activity_log(spark, tables_dir))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess.prepare(spark)
    return load_activity_log(spark, tables_dir)


# The parsed log in DuckDB: the same shape check and the same pattern as the Spark parser.
EVENTS_SQL = """
WITH ev AS (
  SELECT event_id, user_id, session_id, event_type, amount, "timestamp",
         CASE WHEN regexp_full_match("timestamp", '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime("timestamp", '%d-%b-%Y %H:%M') END AS event_time
  FROM activity_log)
"""


# ---------------------------------------------------------------- parsing


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with ``timestamp`` replaced by the parsed ``event_time``."""
    return _events(spark, tables_dir)


PARSE_EVENT_TIME_SQL = EVENTS_SQL + "SELECT event_id, user_id, session_id, event_type, amount, event_time FROM ev"


def activity_timestamp_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose time does not parse, with the reason."""
    return ops.timestamp_rejects(_raw(spark, tables_dir))


ACTIVITY_TIMESTAMP_REJECTS_SQL = EVENTS_SQL + """
SELECT event_id, user_id, session_id, event_type, "timestamp", amount,
       CASE WHEN "timestamp" IS NULL OR "timestamp" = '' THEN 'missing' ELSE 'malformed' END AS reason
FROM ev WHERE event_time IS NULL
"""


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows whose type is exactly 'purchase'."""
    return ops.purchase_events(_events(spark, tables_dir))


PURCHASE_EVENTS_SQL = EVENTS_SQL + """
SELECT event_id, user_id, session_id, event_type, amount, event_time FROM ev WHERE event_type = 'purchase'
"""


# ---------------------------------------------------------------- the report's results


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per day, ascending."""
    return ops.daily_activity(_events(spark, tables_dir))


DAILY_ACTIVITY_SQL = EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS date, count(event_id) AS total_events
FROM ev GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, ascending."""
    return ops.unique_users(_raw(spark, tables_dir))


UNIQUE_USERS_SQL = "SELECT DISTINCT user_id FROM activity_log ORDER BY 1 NULLS FIRST"


def sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions per user."""
    return ops.sessions_per_user(_raw(spark, tables_dir))


SESSIONS_PER_USER_SQL = """
SELECT user_id, count(DISTINCT session_id) AS unique_sessions_count
FROM activity_log GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def events_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user session, ascending by count."""
    return ops.events_per_session(_raw(spark, tables_dir))


EVENTS_PER_SESSION_SQL = """
SELECT user_id, session_id, count(event_id) AS count_events_in_session
FROM activity_log GROUP BY 1, 2 ORDER BY 3, 1 NULLS FIRST, 2 NULLS FIRST
"""


def sessions_fewest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 sessions the report previews: fewest events first."""
    return ops.sessions_fewest_events(_raw(spark, tables_dir))


SESSIONS_FEWEST_EVENTS_SQL = EVENTS_PER_SESSION_SQL + " LIMIT 20"


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last and seconds between, per user session."""
    return ops.session_durations(_events(spark, tables_dir))


SESSION_DURATIONS_SQL = EVENTS_SQL + """
SELECT user_id, session_id, min(event_time) AS min_time, max(event_time) AS max_time,
       date_diff('second', min(event_time), max(event_time)) AS session_duration_seconds
FROM ev GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def activity_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole activity job: parse, write the five table results, return the scalar summary.

    One scan feeds two aggregates: events per day, and the per-session rollup. The rollup is
    written once and the user, session and duration results are read from it, so the raw log
    is shuffled by session only once.
    """
    out = output_dir or sess.job_dir(spark, "activity_report", tables_dir)
    events = _events(spark, tables_dir)

    ops.daily_activity(events).write.mode("overwrite").parquet(f"{out}/daily_activity")
    ops.session_rollup(events).write.mode("overwrite").parquet(f"{out}/session_rollup")
    sessions = spark.read.parquet(f"{out}/session_rollup")

    ops.unique_users(sessions).write.mode("overwrite").parquet(f"{out}/unique_users")
    (
        sessions.groupBy("user_id")
        .agg(F.count("session_id").alias("unique_sessions_count"))
        .orderBy(F.col("user_id").asc_nulls_first())
        .write.mode("overwrite")
        .parquet(f"{out}/sessions_per_user")
    )
    (
        sessions.select("user_id", "session_id", F.col("event_ids").alias("count_events_in_session"))
        .orderBy("count_events_in_session", F.col("user_id").asc_nulls_first(), F.col("session_id").asc_nulls_first())
        .write.mode("overwrite")
        .parquet(f"{out}/events_per_session")
    )
    (
        sessions.select(
            "user_id",
            "session_id",
            "min_time",
            "max_time",
            ops.duration_seconds(F.col("min_time"), F.col("max_time")).alias("session_duration_seconds"),
        )
        .orderBy(F.col("user_id").asc_nulls_first(), F.col("session_id").asc_nulls_first())
        .write.mode("overwrite")
        .parquet(f"{out}/session_durations")
    )
    return ops.report_summary(sessions)


ACTIVITY_REPORT_SQL = EVENTS_SQL + """
, s AS (
  SELECT user_id, session_id, date_diff('second', min(event_time), max(event_time)) AS d FROM ev GROUP BY 1, 2)
SELECT
  (SELECT count(event_id) FROM ev) AS total_events,
  (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ev)) AS unique_users,
  (SELECT count(*) FROM (SELECT DISTINCT session_id FROM ev)) AS total_unique_sessions,
  (SELECT count(event_id) FROM ev WHERE event_type = 'purchase') AS count_purchase_amount,
  (SELECT CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) FROM ev WHERE event_type = 'purchase') AS sum_purchase_amount,
  (SELECT CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) / count(amount) FROM ev WHERE event_type = 'purchase')
    AS average_purchase_amount,
  (SELECT avg(d) FROM s) AS average_session_duration_seconds
"""


# ---------------------------------------------------------------- further results


def daily_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per day: count, total, mean."""
    return ops.daily_purchases(_events(spark, tables_dir))


DAILY_PURCHASES_SQL = EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS date, count(event_id) AS purchase_count,
       CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS purchase_amount,
       CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) / count(amount) AS average_amount
FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def event_type_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day and event type as written."""
    return ops.event_type_daily_mix(_events(spark, tables_dir))


EVENT_TYPE_DAILY_MIX_SQL = EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS date, event_type, count(*) AS events
FROM ev WHERE event_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per user."""
    return ops.user_activity_profile(_events(spark, tables_dir))


USER_ACTIVITY_PROFILE_SQL = EVENTS_SQL + """
SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(CAST(amount AS DECIMAL(38,2))) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS purchase_amount,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days
FROM ev WHERE user_id IS NOT NULL GROUP BY 1
"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user session with purchases, revenue and span."""
    return ops.session_summary(_events(spark, tables_dir))


SESSION_SUMMARY_SQL = EVENTS_SQL + """
SELECT user_id, session_id, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(CAST(amount AS DECIMAL(38,2))) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS revenue,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       date_diff('second', min(event_time), max(event_time)) AS duration_seconds
FROM ev WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2
"""


def top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 users with the largest purchase total."""
    return ops.top_spenders(_raw(spark, tables_dir))


TOP_SPENDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, user_id) AS INTEGER) AS rank, user_id, total FROM (
  SELECT user_id, CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total
  FROM activity_log WHERE event_type = 'purchase' AND user_id IS NOT NULL AND amount IS NOT NULL
  GROUP BY 1) ORDER BY rank LIMIT 100
"""


def longest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 longest user sessions."""
    return ops.longest_sessions(_events(spark, tables_dir))


LONGEST_SESSIONS_SQL = EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY duration_seconds DESC, user_id, session_id) AS INTEGER) AS rank,
       user_id, session_id, duration_seconds, events FROM (
  SELECT user_id, session_id, date_diff('second', min(event_time), max(event_time)) AS duration_seconds,
         count(*) AS events
  FROM ev WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2)
WHERE duration_seconds IS NOT NULL ORDER BY rank LIMIT 100
"""


def shared_session_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session ids used by more than one user."""
    return ops.shared_session_ids(_raw(spark, tables_dir))


SHARED_SESSION_IDS_SQL = """
SELECT session_id, count(DISTINCT user_id) AS user_count,
       list(DISTINCT user_id ORDER BY user_id) AS users, count(*) AS rows
FROM activity_log WHERE user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
"""


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids on more than one row: redelivery or reuse."""
    return ops.duplicate_event_ids(_raw(spark, tables_dir))


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, sum(n) AS row_count, count(*) AS distinct_rows FROM (
  SELECT event_id, user_id, session_id, event_type, "timestamp", amount, count(*) AS n
  FROM activity_log WHERE event_id IS NOT NULL GROUP BY ALL)
GROUP BY 1 HAVING sum(n) >= 2
"""


def activity_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row data-quality profile of the raw log."""
    return ops.activity_quality_summary(_raw(spark, tables_dir))


ACTIVITY_QUALITY_SUMMARY_SQL = EVENTS_SQL + """
SELECT count(*) AS rows,
  count(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
  count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
  count(*) FILTER (WHERE session_id IS NULL) AS null_session_id,
  count(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
  count(*) FILTER (WHERE amount IS NULL) AS null_amount,
  count(*) FILTER (WHERE "timestamp" IS NOT NULL AND event_time IS NULL) AS bad_timestamp,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_log)) AS repeated_rows,
  count(*) FILTER (WHERE event_type IS DISTINCT FROM 'purchase' AND lower(trim(event_type)) = 'purchase')
    AS variant_purchase_type,
  count(*) FILTER (WHERE amount IS NOT NULL AND event_type IS DISTINCT FROM 'purchase') AS amount_on_non_purchase
FROM ev
"""


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users first seen on each day."""
    return ops.new_users_per_day(_events(spark, tables_dir))


NEW_USERS_PER_DAY_SQL = EVENTS_SQL + """
SELECT CAST(f AS DATE) AS date, count(*) AS new_users FROM (
  SELECT user_id, min(event_time) AS f FROM ev
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
GROUP BY 1 ORDER BY 1
"""


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct users per hour of day."""
    return ops.hourly_activity(_events(spark, tables_dir))


HOURLY_ACTIVITY_SQL = EVENTS_SQL + """
SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS events, count(DISTINCT user_id) AS users
FROM ev WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per ISO week."""
    return ops.weekly_active_users(_events(spark, tables_dir))


WEEKLY_ACTIVE_USERS_SQL = EVENTS_SQL + """
SELECT CAST(isoyear(event_time) AS INTEGER) AS iso_year, CAST(week(event_time) AS INTEGER) AS iso_week,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM ev WHERE event_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def purchase_conversion_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sessions with a purchase, by session start day."""
    return ops.purchase_conversion_by_day(_events(spark, tables_dir))


PURCHASE_CONVERSION_BY_DAY_SQL = EVENTS_SQL + """
SELECT CAST(s AS DATE) AS date, count(*) AS sessions, CAST(sum(c) AS BIGINT) AS converted,
       sum(c) / count(*) AS rate FROM (
  SELECT user_id, session_id, min(event_time) AS s,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS c
  FROM ev WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2)
WHERE s IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions by power-of-two bucket of their row count."""
    return ops.session_length_histogram(_raw(spark, tables_dir))


SESSION_LENGTH_HISTOGRAM_SQL = """
WITH s AS (SELECT count(*) AS n FROM activity_log
           WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY user_id, session_id),
b AS (SELECT n, CAST(1 AS BIGINT) << CAST(length(bin(n)) - 1 AS INTEGER) AS bucket_start FROM s)
SELECT bucket_start, count(*) AS sessions, CAST(sum(n) AS BIGINT) AS events FROM b GROUP BY 1 ORDER BY 1
"""


# ---------------------------------------------------------------- approximate and sampled


def approx_daily_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct users per day."""
    return ops.approx_daily_unique_users(_events(spark, tables_dir))


def approx_total_unique_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct session ids."""
    return ops.approx_total_unique_sessions(_raw(spark, tables_dir))


def approx_session_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of session duration."""
    return ops.approx_session_duration_percentiles(_events(spark, tables_dir))


def approx_daily_purchase_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median purchase amount per day."""
    return ops.approx_daily_purchase_median(_events(spark, tables_dir))


def session_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All rows of about 1% of sessions, chosen by session and seed."""
    return ops.session_sample(_raw(spark, tables_dir), fraction, seed)


# ---------------------------------------------------------------- ingest


def ingest_activity(
    spark: SparkSession, activity: DataFrame, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write valid rows to ``table_dir`` partitioned by event date, bad-time rows to ``quarantine_dir``.

    Both writes replace earlier output, so a rerun gives the same table, never a doubled one.
    Every input row lands in exactly one of the two. Returns the clean table as written.
    """
    parsed = ops.with_event_time(activity)
    (
        parsed.where(F.col("event_time").isNotNull())
        .withColumn("event_date", F.to_date("event_time"))
        .select("event_id", "user_id", "session_id", "event_type", "event_time", "amount", "event_date")
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(table_dir)
    )
    ops.timestamp_rejects(activity).write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(table_dir).select(
        "event_id", "user_id", "session_id", "event_type", "event_time", "amount"
    )


def activity_log_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the raw log with its declared schema into a clean date-partitioned table."""
    out = output_dir or sess.job_dir(spark, "activity_log_ingest", tables_dir)
    return ingest_activity(spark, _raw(spark, tables_dir), f"{out}/events", f"{out}/quarantine")


ACTIVITY_LOG_INGEST_SQL = EVENTS_SQL + """
SELECT event_id, user_id, session_id, event_type, event_time, amount FROM ev WHERE event_time IS NOT NULL
"""

RAW_ACTIVITY_SQL = "SELECT " + ", ".join(f'"{c}"' for c in ACTIVITY_COLUMNS) + " FROM activity_log"
DISTINCT_ACTIVITY_SQL = "SELECT DISTINCT " + ", ".join(f'"{c}"' for c in ACTIVITY_COLUMNS) + " FROM activity_log"
