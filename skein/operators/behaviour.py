"""How users behave over time: inferred sessions, funnels, retention, and a repaired event log.

Inputs are parsed events (``event_time`` instead of the raw timestamp). All steps are built-in functions.
A very active user is first reduced to one row per client session and minute, and then ordered in slices of
an hour, so no task gets all of that user's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.event_time import lenient_event_time
from skein.operators.activity import MONEY, SESSION_KEYS, duration_seconds, purchase_events
from skein.session import cut_lineage

GAP_MINUTES = 30


def _starts(time: Column, last: Column, order: Window, gap: Column) -> Column:
    """The latest ``time`` up to each row that lies more than ``gap`` after the row before."""
    before = F.lag(last).over(order)
    return F.max(F.when(before.isNull() | (time > before + gap), time)).over(order)


def gap_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of each user, split where more than ``gap_minutes`` pass between two events.

    Returns ``user_id, started_at, ended_at, events, client_sessions, same_as_client``. Client session ids take
    no part in the splitting; ``same_as_client`` tells whether a session is exactly one of them. Repeated rows
    count every time; rows without user or time are left out.

    Events are joined to bursts within each hour, then bursts across hours. A user has few bursts an hour,
    however many events there are.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    time, burst = F.col("event_time"), F.col("burst")
    visits = events.where("user_id IS NOT NULL AND event_time IS NOT NULL").groupBy(*SESSION_KEYS, "event_time")
    visits = visits.agg(F.count(F.lit(1)).alias("events")).withColumn("hour", F.date_trunc("hour", time))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("event_time")
    parts = visits.withColumn("burst", _starts(time, time, in_hour, gap)).groupBy("user_id", "burst", "session_id")
    parts = cut_lineage(parts.agg(F.sum("events").alias("events"), F.max("event_time").alias("last")))

    bursts = parts.groupBy("user_id", "burst").agg(F.max("last").alias("last"))
    of_user = Window.partitionBy("user_id").orderBy("burst")
    started = bursts.select("user_id", "burst", _starts(burst, F.col("last"), of_user, gap).alias("started_at"))
    ids = parts.join(started, ["user_id", "burst"]).groupBy("user_id", "started_at", "session_id")
    ids = ids.agg(F.sum("events").alias("events"), F.max("last").alias("last"))
    spans = F.count(F.lit(1)).over(Window.partitionBy(*SESSION_KEYS))
    same = (F.count(F.lit(1)) == 1) & (F.count("session_id") == 1) & (F.max("spans") == 1)
    return (
        ids.withColumn("spans", spans)
        .groupBy("user_id", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("events").alias("events"),
            F.count("session_id").alias("client_sessions"),
            same.alias("same_as_client"),
        )
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Per day of their first event, sessions that viewed, then filled the cart, then purchased.

    Each step counts only at or after the one before. One aggregation finds all three: only the times of cart
    events are kept, at most one for each minute of the log, so sessions are never sorted.
    """
    kind, time = F.col("event_type"), F.col("event_time")
    sessions = events.where("user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL")
    steps = sessions.groupBy(*SESSION_KEYS).agg(
        F.min("event_time").alias("started_at"),
        F.min(F.when(kind == "view", time)).alias("view"),
        F.collect_set(F.when(kind == "add_to_cart", time)).alias("carts"),
        F.max(F.when(kind == "purchase", time)).alias("purchase"),
    )
    cart = F.array_min(F.filter("carts", lambda t: t >= F.col("view")))
    return (
        steps.withColumn("cart", cart)
        .groupBy(F.to_date("started_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count("view").alias("viewed"),
            F.count("cart").alias("carted"),
            F.count_if(F.col("purchase") >= F.col("cart")).alias("purchased"),
        )
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """How often each event type directly follows another within a session, and its share of what follows.

    Returns ``from_type, to_type, transitions, share``; a NULL ``from_type`` opens a session, a NULL ``to_type``
    ends it. Repeated rows count once; rows with a NULL in any key, type or time are left out.

    Sessions are ordered hour by hour, and the hours then joined by their first and last types alone, so that
    no task sorts a whole session.
    """
    columns = [*SESSION_KEYS, "event_time", "event_id", "event_type"]
    known = events.select(*columns).dropna().distinct().withColumn("hour", F.date_trunc("hour", "event_time"))
    kind = F.col("event_type")
    in_hour = Window.partitionBy(*SESSION_KEYS, "hour").orderBy("event_time", "event_id", "event_type")
    steps = known.select(
        *SESSION_KEYS, "hour", kind.alias("to_type"), F.lag(kind).over(in_hour).alias("from_type"), F.lead(kind).over(in_hour).alias("next")
    )
    hours = steps.groupBy(*SESSION_KEYS, "hour").agg(
        F.max(F.when(F.col("from_type").isNull(), F.col("to_type"))).alias("first"),
        F.max(F.when(F.col("next").isNull(), F.col("to_type"))).alias("last"),
    )
    of_session = Window.partitionBy(*SESSION_KEYS).orderBy("hour")
    enters = F.struct(F.lag("last").over(of_session).alias("from_type"), F.col("first").alias("to_type"))
    leaves = F.when(F.lead("hour").over(of_session).isNull(), F.struct(F.col("last").alias("from_type"), F.lit(None).cast("string").alias("to_type")))
    joints = hours.select(F.array_compact(F.array(enters, leaves)).alias("steps")).select(F.inline("steps"))
    pairs = steps.where("from_type IS NOT NULL").select("from_type", "to_type").unionByName(joints)
    counted = pairs.groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("transitions"))
    return counted.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_type")))


def buyer_scores(events: DataFrame, grades: int = 5) -> DataFrame:
    """Buyers rated from 1 to ``grades`` by last purchase, number of purchases and spend.

    A score is ``1 + floor(grades * b / n)`` for ``b`` of ``n`` buyers with a smaller value, so equal values
    share a score. Purchases without user or time are left out; NULL amounts add nothing.

    Only the values at which scores rise are needed, ``grades - 1`` for each measure. They are found exactly, from
    running totals over ranges of the distinct values, so no task ranks all buyers.
    """
    bought = purchase_events(events).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    buyers = cut_lineage(
        bought.groupBy("user_id").agg(
            F.max("event_time").alias("last_purchase"),
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum(F.col("amount").cast(MONEY)), F.lit(0).cast(MONEY)).alias("spend"),
        )
    )
    measures = {"recency_score": F.unix_seconds("last_purchase"), "frequency_score": F.col("purchases"), "spend_score": F.col("spend")}
    values = F.array(*[F.struct(F.lit(name).alias("measure"), v.cast(MONEY).alias("value")) for name, v in measures.items()])
    counts = buyers.select(F.inline(values)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    # Each range of values is a part of its own; materialised, so that the parts stay as they are.
    ranged = cut_lineage(counts.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("measure", "part").agg(F.sum("n").alias("n"))
    offsets = parts.select("measure", "part", F.coalesce(F.sum("n").over(before("part").partitionBy("measure")), F.lit(0)).alias("offset"))
    smaller = F.col("offset") + F.coalesce(F.sum("n").over(before("value").partitionBy("measure", "part")), F.lit(0))
    total = buyers.count()
    ranked = ranged.join(offsets, ["measure", "part"]).select("measure", "value", "n", smaller.alias("smaller"))
    # Buyers above a value have a higher score if the value's buyers include the k-th part of all.
    rises = F.floor(grades * (F.col("smaller") + F.col("n")) / F.lit(total)) - F.floor(grades * F.col("smaller") / F.lit(total))
    cuts = ranked.withColumn("rises", rises.cast("int")).where("rises > 0")
    # At most grades - 1 rows for each measure, and one for its greatest value.
    found = [(r["measure"], r["value"], r["rises"]) for r in cuts.select("measure", "value", "rises").collect()]

    def score(name: str) -> Column:
        passed = [F.when(measures[name] > F.lit(v), F.lit(n)).otherwise(0) for measure, v, n in found if measure == name]
        return sum(passed, F.lit(1)).cast("int").alias(name)

    return buyers.select("user_id", "last_purchase", "purchases", F.col("spend").cast("double").alias("spend"), *map(score, measures))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in each week, how many are active in it and in each later week.

    Returns ``cohort_week, weeks_since, cohort_users, active_users, retention``; weeks begin on Monday.
    """
    seen = events.where("user_id IS NOT NULL AND event_time IS NOT NULL")
    # One row per user and week from here on, however active the user is.
    weeks = seen.select("user_id", F.to_date(F.date_trunc("week", "event_time")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = weeks.withColumn("cohort_week", first).groupBy("cohort_week", since.alias("weeks_since"))
    # All of a cohort's users are active in its first week.
    cohort = F.first("active_users").over(Window.partitionBy("cohort_week").orderBy("weeks_since"))
    return active.agg(F.count(F.lit(1)).alias("active_users")).select(
        "cohort_week",
        "weeks_since",
        cohort.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort).alias("retention"),
    )


def repaired_events(activity: DataFrame) -> DataFrame:
    """Raw rows with ``event_time`` read from any known layout and ``event_type`` in one spelling.

    All rows stay, those without a readable time included.
    """
    kind = F.lower(F.regexp_replace("event_type", r"^\s+|\s+$", ""))
    return activity.withColumns({"event_time": lenient_event_time(F.col("timestamp")), "event_type": kind})


# ---------------------------------------------------------------- rounded totals


def rounded_mean(total: Column, n: Column, places: int = 2) -> Column:
    """``total / n`` as a double, rounded to ``places`` with halves away from zero; NULL if ``n`` is 0.

    ``total`` is a whole number or an exact decimal with at most ``places`` decimals, so that halves are exact.
    """
    units = (total * 10**places).cast("decimal(38,0)")
    twice = F.nullif(2 * n, F.lit(0)).cast("decimal(38,0)")
    whole = F.floor((2 * F.abs(units) + n) / twice)
    return F.signum(units) * whole.cast("double") / 10**places


def rounded_purchase_totals(events: DataFrame, places: int = 2) -> DataFrame:
    """One row: purchases with an id, the exact sum of their amounts and its rounded mean."""
    total = F.sum(F.col("amount").cast(MONEY))
    return purchase_events(events).agg(
        F.count("event_id").alias("count_purchase_amount"),
        total.cast("double").alias("sum_purchase_amount"),
        rounded_mean(total, F.count("amount"), places).alias("average_purchase_amount"),
    )


def session_totals(events: DataFrame, places: int = 2) -> DataFrame:
    """One row: distinct session ids (NULL is one) and the rounded mean duration of user sessions."""
    sessions = events.groupBy(*SESSION_KEYS).agg(
        duration_seconds(F.min("event_time"), F.max("event_time")).alias("seconds")
    )
    unnamed = F.coalesce(F.max(F.col("session_id").isNull().cast("bigint")), F.lit(0))
    return sessions.agg(
        (F.count_distinct("session_id") + unnamed).alias("total_unique_sessions"),
        rounded_mean(F.sum("seconds"), F.count("seconds"), places).alias("average_session_duration_seconds"),
    )
