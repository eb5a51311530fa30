"""Activity-log operators: daily, user, session and purchase results over parsed events.

Every operator is a DataFrame -> DataFrame transformation built from Spark's own functions, so
the plans stay inside whole-stage codegen and aggregate in two phases (partial on the map side,
final after the shuffle). Sessions are supplied ids, grouped by ``(user_id, session_id)``; a
session id reused by another user is another session. Counts of ``event_id`` skip NULL ids and
count repeated rows every time.

Money is summed as ``decimal(38,2)`` and turned back into a double, so totals are the exact sum
of the two-decimal amounts, whatever the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.event_time import EVENT_TIME_FORMAT, event_time, is_purchase, strict_event_time
from skein.sources.activity import ACTIVITY_COLUMNS

SESSION_KEYS = ["user_id", "session_id"]
MONEY = "decimal(38,2)"


def money_sum(amount: Column) -> Column:
    """Exact sum of two-decimal amounts, as a double; NULL when there is none."""
    return F.sum(amount.cast(MONEY)).cast("double")


def money_mean(amount: Column) -> Column:
    """Mean of the non-NULL amounts: exact sum divided by their number."""
    return money_sum(amount) / F.count(amount)


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds between two timestamps."""
    return (F.unix_timestamp(end) - F.unix_timestamp(start)).cast("bigint")


# ---------------------------------------------------------------- parsing and filters


def parse_event_time(activity: DataFrame, fmt: str = EVENT_TIME_FORMAT, strict: bool = False) -> DataFrame:
    """Replace ``timestamp`` with ``event_time``; text that is not a valid time gives NULL.

    With ``strict=True`` a malformed non-NULL time fails the job instead.
    """
    parse = strict_event_time if strict else event_time
    return activity.withColumn("event_time", parse(F.col("timestamp"), fmt)).drop("timestamp")


def with_event_time(activity: DataFrame) -> DataFrame:
    """Keep the raw columns and add the parsed ``event_time``."""
    return activity.withColumn("event_time", event_time(F.col("timestamp")))


def timestamp_rejects(activity: DataFrame) -> DataFrame:
    """Raw rows whose time does not parse, with ``reason`` 'missing' (NULL or empty) or 'malformed'."""
    ts = F.col("timestamp")
    return (
        activity.where(event_time(ts).isNull())
        .withColumn("reason", F.when(ts.isNull() | (ts == ""), F.lit("missing")).otherwise(F.lit("malformed")))
        .select(*ACTIVITY_COLUMNS, "reason")
    )


def purchase_events(events: DataFrame, event_type: str = "purchase") -> DataFrame:
    """Rows whose ``event_type`` equals ``event_type`` exactly; NULL types drop out."""
    return events.where(F.col("event_type") == F.lit(event_type))


# ---------------------------------------------------------------- the ten report results


def daily_activity(events: DataFrame) -> DataFrame:
    """Events per day of ``event_time`` (NULL day included), ascending by date."""
    return (
        events.groupBy(F.to_date("event_time").alias("date"))
        .agg(F.count("event_id").alias("total_events"))
        .orderBy(F.col("date").asc_nulls_first())
    )


def unique_users(events: DataFrame) -> DataFrame:
    """Distinct users, ascending, NULL first."""
    return events.select("user_id").distinct().orderBy(F.col("user_id").asc_nulls_first())


def total_unique_sessions(events: DataFrame) -> DataFrame:
    """One row: distinct session ids over all users, a NULL id counting as one value."""
    return events.select("session_id").distinct().agg(F.count(F.lit(1)).alias("total_unique_sessions"))


def sessions_per_user(events: DataFrame) -> DataFrame:
    """Distinct non-NULL session ids per user (NULL user one group), ordered by user."""
    return (
        events.groupBy("user_id")
        .agg(F.count_distinct("session_id").alias("unique_sessions_count"))
        .orderBy(F.col("user_id").asc_nulls_first())
    )


def events_per_session(events: DataFrame) -> DataFrame:
    """Non-NULL event ids per ``(user_id, session_id)``, ascending by count, ties by the keys."""
    return (
        events.groupBy(*SESSION_KEYS)
        .agg(F.count("event_id").alias("count_events_in_session"))
        .orderBy(
            F.col("count_events_in_session").asc(),
            F.col("user_id").asc_nulls_first(),
            F.col("session_id").asc_nulls_first(),
        )
    )


def sorted_preview(df: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-k, planned as TakeOrderedAndProject."""
    return df.orderBy(*order).limit(n)


def sessions_fewest_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sessions with the fewest events, as the report previews them."""
    per_session = events.groupBy(*SESSION_KEYS).agg(F.count("event_id").alias("count_events_in_session"))
    return sorted_preview(
        per_session,
        [
            F.col("count_events_in_session").asc(),
            F.col("user_id").asc_nulls_first(),
            F.col("session_id").asc_nulls_first(),
        ],
        n,
    )


def purchase_totals(events: DataFrame) -> DataFrame:
    """One row: purchase event ids, exact amount total and mean of non-NULL amounts."""
    amount = F.col("amount")
    return purchase_events(events).agg(
        F.count("event_id").alias("count_purchase_amount"),
        money_sum(amount).alias("sum_purchase_amount"),
        money_mean(amount).alias("average_purchase_amount"),
    )


def session_durations(events: DataFrame) -> DataFrame:
    """First and last event time of each session and the whole seconds between them."""
    return (
        events.groupBy(*SESSION_KEYS)
        .agg(F.min("event_time").alias("min_time"), F.max("event_time").alias("max_time"))
        .withColumn("session_duration_seconds", duration_seconds(F.col("min_time"), F.col("max_time")))
        .orderBy(F.col("user_id").asc_nulls_first(), F.col("session_id").asc_nulls_first())
    )


def avg_session_duration(events: DataFrame, round_to: int | None = None) -> DataFrame:
    """Unweighted mean duration over sessions that have an event time."""
    per_session = events.groupBy(*SESSION_KEYS).agg(
        duration_seconds(F.min("event_time"), F.max("event_time")).alias("d")
    )
    mean = F.avg("d")
    if round_to is not None:
        mean = F.round(mean, round_to)
    return per_session.agg(mean.alias("average_session_duration_seconds"))


def session_rollup(events: DataFrame) -> DataFrame:
    """One row per ``(user_id, session_id)`` carrying every per-session measure the report needs.

    This is the one wide shuffle of the report; the other results are read from it.
    """
    purchase = is_purchase("event_type")
    return events.groupBy(*SESSION_KEYS).agg(
        F.count("event_id").alias("event_ids"),
        F.count(F.lit(1)).alias("rows"),
        F.min("event_time").alias("min_time"),
        F.max("event_time").alias("max_time"),
        F.count(F.when(purchase, F.col("event_id"))).alias("purchase_ids"),
        F.count(F.when(purchase, F.lit(1))).alias("purchases"),
        F.sum(F.when(purchase, F.col("amount").cast(MONEY))).alias("purchase_amount"),
        F.count(F.when(purchase, F.col("amount"))).alias("purchase_amounts"),
    )


def report_summary(sessions: DataFrame) -> DataFrame:
    """The report's scalar results, in one row, from :func:`session_rollup`."""
    duration = duration_seconds(F.col("min_time"), F.col("max_time"))
    null_user = F.max(F.col("user_id").isNull().cast("int"))
    null_session = F.max(F.col("session_id").isNull().cast("int"))
    amount_sum = F.sum("purchase_amount").cast("double")
    return sessions.agg(
        F.sum("event_ids").cast("bigint").alias("total_events"),
        (F.count_distinct("user_id") + null_user).cast("bigint").alias("unique_users"),
        (F.count_distinct("session_id") + null_session).cast("bigint").alias("total_unique_sessions"),
        F.sum("purchase_ids").cast("bigint").alias("count_purchase_amount"),
        amount_sum.alias("sum_purchase_amount"),
        (amount_sum / F.sum("purchase_amounts")).alias("average_purchase_amount"),
        F.avg(duration).alias("average_session_duration_seconds"),
    )


# ---------------------------------------------------------------- further activity results


def daily_purchases(events: DataFrame) -> DataFrame:
    """Purchases per day: event ids, exact amount total and mean."""
    amount = F.col("amount")
    return (
        purchase_events(events)
        .where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("date"))
        .agg(
            F.count("event_id").alias("purchase_count"),
            money_sum(amount).alias("purchase_amount"),
            money_mean(amount).alias("average_amount"),
        )
        .orderBy("date")
    )


def event_type_daily_mix(events: DataFrame) -> DataFrame:
    """Rows per day and event type as written (NULL type a group of its own)."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("date"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("date", F.col("event_type").asc_nulls_first())
    )


def user_activity_profile(events: DataFrame) -> DataFrame:
    """One row per user: rows, sessions, purchases, spend, first and last time, active days."""
    purchase = is_purchase("event_type")
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.count(F.when(purchase, F.lit(1))).alias("purchases"),
            money_sum(F.when(purchase, F.col("amount"))).alias("purchase_amount"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count_distinct(F.to_date("event_time")).alias("active_days"),
        )
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session with both keys set: rows, purchases, revenue, start, end, duration."""
    purchase = is_purchase("event_type")
    return (
        events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(purchase, F.lit(1))).alias("purchases"),
            money_sum(F.when(purchase, F.col("amount"))).alias("revenue"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
        )
        .withColumn("duration_seconds", duration_seconds(F.col("started_at"), F.col("ended_at")))
    )


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    # ``top`` is already cut to k rows, so a global window over it is a k-row sort.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_spenders(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the largest purchase total, ties to the smaller user id."""
    totals = (
        purchase_events(events)
        .where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("user_id")
        .agg(money_sum(F.col("amount")).alias("total"))
    )
    order = [F.col("total").desc(), F.col("user_id").asc()]
    return _ranked(totals.orderBy(*order).limit(k), order).select("rank", "user_id", "total")


def longest_sessions(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` sessions with the longest span between first and last event."""
    spans = (
        events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(
            duration_seconds(F.min("event_time"), F.max("event_time")).alias("duration_seconds"),
            F.count(F.lit(1)).alias("events"),
        )
        .where(F.col("duration_seconds").isNotNull())
    )
    order = [F.col("duration_seconds").desc(), F.col("user_id").asc(), F.col("session_id").asc()]
    return _ranked(spans.orderBy(*order).limit(k), order).select(
        "rank", "user_id", "session_id", "duration_seconds", "events"
    )


def shared_session_ids(activity: DataFrame) -> DataFrame:
    """Session ids seen with two or more distinct users, with those users and the row count.

    Rows are first reduced to distinct ``(session_id, user_id)`` pairs with their row counts, so
    the per-session user list is built from distinct users only.
    """
    pairs = (
        activity.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("session_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.sort_array(F.collect_list("user_id")).alias("users"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.col("user_count") >= 2)
    )


def duplicate_event_ids(activity: DataFrame) -> DataFrame:
    """Event ids on two or more rows: their rows and how many of those rows differ.

    ``distinct_rows`` 1 means pure redelivery; more means the id was reused for another event.
    """
    copies = activity.where(F.col("event_id").isNotNull()).groupBy(*ACTIVITY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        copies.groupBy("event_id")
        .agg(F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def activity_quality_summary(activity: DataFrame) -> DataFrame:
    """One-row profile of the raw log: NULLs per column, bad times, repeats, type variants.

    Rows are first folded into distinct rows with multiplicities (one shuffle with map-side
    combine), and every measure is a weighted sum over those.
    """
    copies = activity.groupBy(*ACTIVITY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    et = F.col("event_type")
    not_purchase = ~is_purchase(et)
    return copies.agg(
        F.sum(n).cast("bigint").alias("rows"),
        *[weighted(F.col(c).isNull()).alias(f"null_{c}") for c in ("event_id", "user_id", "session_id", "event_type", "amount")],
        weighted(F.col("timestamp").isNotNull() & event_time(F.col("timestamp")).isNull()).alias("bad_timestamp"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        weighted(not_purchase & (F.lower(F.trim(et)) == F.lit("purchase"))).alias("variant_purchase_type"),
        weighted(F.col("amount").isNotNull() & not_purchase).alias("amount_on_non_purchase"),
    )


def new_users_per_day(events: DataFrame) -> DataFrame:
    """Users whose least event time falls on each day."""
    first = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(F.min("event_time").alias("first_time"))
    )
    return (
        first.groupBy(F.to_date("first_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("new_users"))
        .orderBy("date")
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Rows and distinct users per hour of day, over rows with an event time."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
        .orderBy("hour")
    )


def iso_year(ts: Column) -> Column:
    """ISO-8601 week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and rows per ISO year and week of ``event_time``."""
    ts = F.col("event_time")
    return (
        events.where(ts.isNotNull())
        .groupBy(iso_year(ts).alias("iso_year"), F.weekofyear(ts).alias("iso_week"))
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
        .orderBy("iso_year", "iso_week")
    )


def purchase_conversion_by_day(events: DataFrame) -> DataFrame:
    """Share of sessions with a purchase row, by the day of the session's first event."""
    sessions = (
        events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max(is_purchase("event_type").cast("int")).alias("converted"),
        )
        .where(F.col("started_at").isNotNull())
    )
    return (
        sessions.groupBy(F.to_date("started_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("converted").cast("bigint").alias("converted"))
        .withColumn("rate", F.col("converted") / F.col("sessions"))
        .orderBy("date")
    )


def power_of_two_floor(n: Column) -> Column:
    """Largest power of two not above ``n`` (n >= 1), corrected for floating-point log error."""
    guess = F.pow(F.lit(2.0), F.floor(F.log2(n))).cast("bigint")
    return (
        F.when(guess * 2 <= n, guess * 2).when(guess > n, F.floor(guess / 2).cast("bigint")).otherwise(guess)
    )


def session_length_histogram(activity: DataFrame) -> DataFrame:
    """Sessions and their rows, bucketed by the largest power of two not above the row count."""
    sizes = (
        activity.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        sizes.groupBy(power_of_two_floor(F.col("n")).alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("n").cast("bigint").alias("events"))
        .orderBy("bucket_start")
    )


# ---------------------------------------------------------------- approximate results


def approx_daily_unique_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (relative standard deviation ``rsd``)."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("date"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))
        .orderBy("date")
    )


def approx_total_unique_sessions(activity: DataFrame, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL session ids over the whole log."""
    return activity.agg(F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions_estimate"))


def approx_session_duration_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of session duration; rank error at most 1/accuracy of n."""
    per_session = events.groupBy(*SESSION_KEYS).agg(
        duration_seconds(F.min("event_time"), F.max("event_time")).alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return per_session.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_daily_purchase_median(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median purchase amount per day, with the exact purchase count."""
    return (
        purchase_events(events)
        .where(F.col("event_time").isNotNull() & F.col("amount").isNotNull())
        .groupBy(F.to_date("event_time").alias("date"))
        .agg(
            F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"),
            F.count(F.lit(1)).alias("purchases"),
        )
        .orderBy("date")
    )


# ---------------------------------------------------------------- sampling


def session_sample(activity: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All rows of a random ``fraction`` of sessions, chosen per session by a hash of pair and seed.

    The decision needs no shuffle: every row of a session hashes to the same value, so each task
    keeps or drops its rows on its own, and the same seed always gives the same sample.
    """
    u, s = F.col("user_id"), F.col("session_id")
    h = F.xxhash64(F.lit(seed), u.isNull(), u, s.isNull(), s)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return activity.where(unit < F.lit(fraction))
