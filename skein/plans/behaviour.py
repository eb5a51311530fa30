"""Jobs on user behaviour over ``activity_log``: inferred sessions, funnel, retention, repaired log, totals.

Beside each job sits the DuckDB SQL that states the same result over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein import session as sess
from skein.functions.event_time import lenient_event_time
from skein.operators import activity, behaviour
from skein.plans.activity import EVENTS_SQL
from skein.sources.activity import ACTIVITY_COLUMNS, load_activity_log


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess.prepare(spark)
    return activity.parse_event_time(load_activity_log(spark, tables_dir))


def session_gap_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions inferred from 30 minutes without events, compared with the client's session ids."""
    return behaviour.gap_sessions(_events(spark, tables_dir))


SESSION_GAP_SESSIONS_SQL = EVENTS_SQL + """,
e AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
      FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT *, max(CASE WHEN before IS NULL OR event_time > before + INTERVAL 30 MINUTE THEN event_time END)
             OVER (PARTITION BY user_id ORDER BY event_time) AS started_at FROM e),
c AS (SELECT user_id, session_id AS client_id, count(DISTINCT started_at) AS spans FROM s GROUP BY 1, 2)
SELECT user_id, started_at, max(event_time) AS ended_at, count(*) AS events,
       count(DISTINCT session_id) AS client_sessions,
       count(DISTINCT session_id) = 1 AND count(session_id) = count(*) AND max(spans) = 1 AS same_as_client
FROM s JOIN c USING (user_id) WHERE session_id IS NOT DISTINCT FROM client_id GROUP BY 1, 2
"""


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, sessions that viewed, then filled the cart, then purchased."""
    return behaviour.session_funnel(_events(spark, tables_dir))


SESSION_FUNNEL_SQL = EVENTS_SQL + """,
e AS (SELECT * FROM ev WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT user_id, session_id, min(event_time) AS started_at,
             min(event_time) FILTER (WHERE event_type = 'view') AS seen FROM e GROUP BY 1, 2),
c AS (SELECT user_id, session_id, min(event_time) AS filled FROM e JOIN v USING (user_id, session_id)
      WHERE event_type = 'add_to_cart' AND event_time >= seen GROUP BY 1, 2),
p AS (SELECT DISTINCT user_id, session_id, 1 AS bought FROM e JOIN c USING (user_id, session_id)
      WHERE event_type = 'purchase' AND event_time >= filled)
SELECT CAST(started_at AS DATE) AS date, count(*), count(seen), count(filled), count(bought)
FROM v LEFT JOIN c USING (user_id, session_id) LEFT JOIN p USING (user_id, session_id) GROUP BY 1
"""


def event_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which event type directly follows which within sessions, with how sessions begin and end."""
    return behaviour.event_transitions(_events(spark, tables_dir))


EVENT_TRANSITIONS_SQL = EVENTS_SQL + """,
e AS (SELECT DISTINCT user_id, session_id, event_type, event_id, event_time FROM ev
      WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
        AND event_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT lag(event_type) OVER w AS from_type, event_type, lead(event_type) OVER w AS next FROM e
      WINDOW w AS (PARTITION BY user_id, session_id ORDER BY event_time, event_id, event_type)),
p AS (SELECT from_type, event_type AS to_type FROM s UNION ALL SELECT event_type, NULL FROM s WHERE next IS NULL)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share FROM p GROUP BY 1, 2
"""


def buyer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by recency, number and total of purchases."""
    return behaviour.buyer_scores(_events(spark, tables_dir))


BUYER_SCORES_SQL = EVENTS_SQL + """,
b AS (SELECT user_id, max(event_time) AS last_purchase, count(*) AS purchases,
             coalesce(sum(CAST(amount AS DECIMAL(38, 2))), 0) AS spend
      FROM ev WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
SELECT user_id, last_purchase, purchases, CAST(spend AS DOUBLE) AS spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY b.spend) - 1) // count(*) OVER () AS INT) AS spend_score
FROM b
"""


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by the week in which they were first seen, and how many came back in each later week."""
    return behaviour.weekly_retention(_events(spark, tables_dir))


WEEKLY_RETENTION_SQL = EVENTS_SQL + """,
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week
      FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users, count(*), count(*) / cohort_users
FROM w JOIN f USING (user_id) JOIN n USING (cohort_week) GROUP BY 1, 2, 3
"""


def activity_log_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """A clean event table from the raw log, and a quarantine of rows whose time can't be read.

    Times in other layouts are rescued, type spellings unified, and redelivered copies dropped; rows that share
    an event id but differ elsewhere stay. Both tables replace those of an earlier run.
    """
    sess.prepare(spark)
    out = output_dir or sess.job_dir(spark, "activity_log_repair", tables_dir)
    raw = load_activity_log(spark, tables_dir)
    unread = raw.where(lenient_event_time(F.col("timestamp")).isNull())
    unread.select(*ACTIVITY_COLUMNS).write.mode("overwrite").parquet(f"{out}/quarantine")
    columns = ["event_id", "user_id", "session_id", "event_type", "event_time", "amount"]
    clean = behaviour.repaired_events(raw).where("event_time IS NOT NULL").select(*columns).distinct()
    # Rows of a date come together, so that each date gets few files; large dates are split again.
    dated = clean.withColumn("event_date", F.to_date("event_time")).hint("rebalance", F.col("event_date"))
    dated.write.mode("overwrite").partitionBy("event_date").parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events").select(*columns)


ACTIVITY_LOG_REPAIR_SQL = """
WITH t AS (SELECT *, regexp_replace("timestamp", '^\\s+|\\s+$', '', 'g') AS text FROM activity_log),
p AS (SELECT *, CASE
        WHEN regexp_full_match(text, '\\d{1,2}-[A-Za-z]{3}-\\d{4} \\d\\d:\\d\\d') THEN try_strptime(text, '%d-%b-%Y %H:%M')
        WHEN regexp_full_match(text, '\\d{1,2}-[A-Za-z]{3}-\\d{4} \\d\\d:\\d\\d:\\d\\d') THEN try_strptime(text, '%d-%b-%Y %H:%M:%S')
        WHEN regexp_full_match(text, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d') THEN try_strptime(text, '%Y-%m-%d %H:%M')
        WHEN regexp_full_match(text, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
      END AS event_time FROM t)
SELECT DISTINCT event_id, user_id, session_id, lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS event_type,
       event_time, amount
FROM p WHERE event_time IS NOT NULL
"""


def purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, sum and rounded mean of all purchases."""
    sess.prepare(spark)
    return behaviour.rounded_purchase_totals(load_activity_log(spark, tables_dir))


PURCHASE_TOTALS_SQL = """
SELECT count(event_id), CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE),
       round(sum(CAST(amount AS DECIMAL(18, 2))) / count(amount), 2)
FROM activity_log WHERE event_type = 'purchase'
"""


def session_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unique session ids and rounded mean duration of user sessions."""
    return behaviour.session_totals(_events(spark, tables_dir))


SESSION_TOTALS_SQL = EVENTS_SQL + """,
s AS (SELECT session_id, epoch(max(event_time) - min(event_time)) AS seconds FROM ev GROUP BY user_id, session_id)
SELECT count(DISTINCT session_id) + CAST(bool_or(session_id IS NULL) AS INTEGER), round(avg(seconds), 2) FROM s
"""
