"""Junk-mail operators: junk folders from IMAP listings, message selection, header results, counts.

The junk folder of an account is read from its folder listing: the line with the least
position that contains the ``\\Junk`` flag (a case-sensitive substring test on the whole line),
the text after its first `` "/" ``, with enclosing quotes removed. Messages are identified by
``(account_id, folder, message_id)``; exported copies of one message count once.

Scale notes: the listing is one small row per account, so the folder table is a broadcast
candidate that Spark's adaptive planner confirms at run time. Messages are filtered to junk
folders before any parsing, and the raw bytes are dropped as soon as the headers are cut, so
shuffles carry header fields only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.mail_headers import header_block, parse_headers
from skein.session import spread

MESSAGE_KEYS = ["account_id", "folder", "message_id"]
JUNK_FLAG = "\\Junk"
DELIMITER = ' "/" '
LOOK_BACK_DAYS = 31


# ---------------------------------------------------------------- folders


def _first_flagged_lines(folders: DataFrame, flag: str) -> DataFrame:
    return (
        folders.where(F.col("list_line").contains(flag))
        .groupBy("account_id")
        .agg(F.min_by("list_line", "list_pos").alias("line"))
    )


def _folder_name(line: Column) -> Column:
    at = F.instr(line, DELIMITER)
    return F.when(at > 0, F.btrim(F.substring(line, at + F.lit(len(DELIMITER)), 1 << 30), F.lit('"')))


def junk_folder(folders: DataFrame, flag: str = JUNK_FLAG) -> DataFrame:
    """One row per account with a usable junk folder: ``account_id, folder``."""
    return (
        _first_flagged_lines(folders, flag)
        .select("account_id", _folder_name(F.col("line")).alias("folder"))
        .where(F.col("folder").isNotNull())
    )


def junk_folder_history(captures: DataFrame, flag: str = JUNK_FLAG) -> DataFrame:
    """Each account's junk folder over time: one row per longest run of captures with the same folder.

    Returns ``account_id, folder, valid_from, valid_to, captures``. ``captures`` holds listings taken at several
    times (``captured_at``); NULL stands for no usable junk folder, and for the end of the last run. Runs are
    found month by month and then joined, so an account that is listed all the time is not sorted in one task.
    """
    flagged = F.col("list_line").contains(flag)
    line = F.min_by(F.when(flagged, F.col("list_line")), F.when(flagged, F.col("list_pos")))
    seen = captures.groupBy("account_id", "captured_at").agg(line.alias("line"))
    single = seen.select("account_id", "captured_at", _folder_name(F.col("line")).alias("folder"), F.lit(1).alias("captures"))
    in_months = _runs(single.withColumn("month", F.date_trunc("month", "captured_at")), "account_id", "month")
    runs = _runs(in_months, "account_id")
    following = F.lead("captured_at").over(Window.partitionBy("account_id").orderBy("captured_at"))
    return runs.select(
        "account_id", "folder", F.col("captured_at").alias("valid_from"), following.alias("valid_to"), "captures"
    )


def _runs(captures: DataFrame, *keys: str) -> DataFrame:
    """Join captures that follow each other within ``keys`` and have the same folder."""
    order = Window.partitionBy(*keys).orderBy("captured_at")
    # The row number tells the first row of a group, whose predecessor's folder is NULL too.
    same = (F.row_number().over(order) > 1) & F.lag("folder").over(order).eqNullSafe(F.col("folder"))
    numbered = captures.withColumn("starts", (~same).cast("int")).withColumn("run", F.sum("starts").over(order))
    return (
        numbered.groupBy(*keys, "run")
        .agg(F.first("folder").alias("folder"), F.min("captured_at").alias("captured_at"), F.sum("captures").alias("captures"))
        .drop("run")
    )


def accounts_without_junk_folder(folders: DataFrame, flag: str = JUNK_FLAG) -> DataFrame:
    """Accounts with no junk folder: 'no_junk_line' or 'no_delimiter'."""
    has_flag = F.col("list_line").contains(flag)
    first_flagged = F.min_by(F.when(has_flag, F.col("list_line")), F.when(has_flag, F.col("list_pos")))
    flagged = folders.groupBy("account_id").agg(first_flagged.alias("line"))
    return flagged.select(
        "account_id",
        F.when(F.col("line").isNull(), F.lit("no_junk_line"))
        .when(F.instr(F.col("line"), DELIMITER) == 0, F.lit("no_delimiter"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- messages


def distinct_messages(mail: DataFrame) -> DataFrame:
    """One row per ``(account_id, folder, message_id)``; exported copies are identical."""
    return mail.dropDuplicates(MESSAGE_KEYS)


def junk_messages(raw_mail: DataFrame, folders: DataFrame) -> DataFrame:
    """Raw messages that sit in their account's junk folder, one row per message."""
    junk = junk_folder(folders)
    return distinct_messages(raw_mail.join(junk, ["account_id", "folder"], "left_semi"))


def with_headers(raw_mail: DataFrame) -> DataFrame:
    """Replace ``raw`` by the parsed header fields, one row per distinct message.

    The header block is cut from the raw bytes in the JVM and parsed in the same stage as the
    scan; exported copies are then dropped on the key, so the shuffle carries parsed fields only.
    """
    return _parsed(header_blocks(raw_mail))


def header_blocks(raw_mail: DataFrame) -> DataFrame:
    """``block`` instead of ``raw``: the header part of each message, cut off in the scan stage."""
    return raw_mail.select(*MESSAGE_KEYS, header_block(F.col("raw")).alias("block"))


def _parsed(blocks: DataFrame) -> DataFrame:
    parsed = spread(blocks).select(*MESSAGE_KEYS, parse_headers(F.col("block")).alias("h"))
    return parsed.dropDuplicates(MESSAGE_KEYS).select(
        *MESSAGE_KEYS,
        "h.subject_raw",
        "h.sender",
        "h.date_raw",
        "h.subject",
        "h.subject_full",
        "h.subject_error",
        "h.charset",
        "h.encoding",
        F.to_timestamp_ntz(F.col("h.sent_at"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("sent_at"),
        "h.date_error",
    )


def junk_headers(raw_mail: DataFrame, folders: DataFrame) -> DataFrame:
    """Parsed headers of junk-folder messages.

    Headers are cut first, so that the join with the folders moves no bodies, and parsed after it.
    """
    return _parsed(header_blocks(raw_mail).join(junk_folder(folders), ["account_id", "folder"], "left_semi"))


def mail_header_fields(headers: DataFrame) -> DataFrame:
    """Raw Subject, From and Date values, undecoded."""
    return headers.select(*MESSAGE_KEYS, "subject_raw", "sender", "date_raw")


def decoded_subjects(headers: DataFrame) -> DataFrame:
    """First decoded subject chunk, with an error text where it failed."""
    return headers.select(*MESSAGE_KEYS, "subject", F.col("subject_error").alias("error"))


def decoded_subjects_full(headers: DataFrame) -> DataFrame:
    """All subject chunks decoded and joined."""
    return headers.select(*MESSAGE_KEYS, F.col("subject_full").alias("subject"))


def parsed_mail_dates(headers: DataFrame) -> DataFrame:
    """Wall-clock send time, with an error text where the date failed."""
    return headers.select(*MESSAGE_KEYS, "sent_at", F.col("date_error").alias("error"))


def message_table(headers: DataFrame) -> DataFrame:
    """The message table: decoded subject, raw sender, send time and a combined error."""
    errors = F.concat_ws("; ", F.col("subject_error"), F.col("date_error"))
    return headers.select(
        *MESSAGE_KEYS,
        "subject",
        "sender",
        "sent_at",
        F.when(F.col("subject").isNull() | F.col("sent_at").isNull(), errors).alias("error"),
    )


def iso_calendar(ts: Column) -> list[Column]:
    """ISO-8601 year, week (1-53) and weekday (Monday 1 .. Sunday 7) of a timestamp."""
    return [
        F.extract(F.lit("YEAROFWEEK"), ts).cast("int").alias("iso_year"),
        F.weekofyear(ts).cast("int").alias("iso_week"),
        (F.weekday(ts) + 1).cast("int").alias("iso_day"),
    ]


def mail_iso_calendar(headers: DataFrame) -> DataFrame:
    """ISO calendar parts of each dated message."""
    return headers.where(F.col("sent_at").isNotNull()).select(*MESSAGE_KEYS, "sent_at", *iso_calendar(F.col("sent_at")))


def mail_header_errors(headers: DataFrame) -> DataFrame:
    """Messages whose subject or date failed, with which one and the raw date."""
    return headers.where(F.col("subject").isNull() | F.col("sent_at").isNull()).select(
        *MESSAGE_KEYS,
        F.col("subject").isNull().alias("subject_failed"),
        F.col("sent_at").isNull().alias("date_failed"),
        "date_raw",
    )


# ---------------------------------------------------------------- recent junk and counts


def cutoff(as_of: dt.datetime, days: int = LOOK_BACK_DAYS) -> Column:
    """``as_of`` minus ``days``, as a wall-clock literal."""
    bound = as_of - dt.timedelta(days=days)
    return F.to_timestamp_ntz(F.lit(bound.strftime("%Y-%m-%d %H:%M:%S")), F.lit("yyyy-MM-dd HH:mm:ss"))


def recent(headers: DataFrame, as_of: dt.datetime, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Messages sent at or after the cutoff; there is no upper bound."""
    return headers.where(F.col("sent_at") >= cutoff(as_of, days))


def recent_junk_mail(headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    return recent(headers, as_of).select(*MESSAGE_KEYS, "subject", "sender", "sent_at")


def mail_by_day(headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recent messages per wall-clock day, ordered by day."""
    return (
        recent(headers, as_of)
        .groupBy(F.to_date("sent_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("message_count"))
        .orderBy("date")
    )


def mail_by_week(headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recent messages per ISO week number; weeks of different years are merged."""
    return (
        recent(headers, as_of)
        .groupBy(F.weekofyear("sent_at").cast("int").alias("iso_week"))
        .agg(F.count(F.lit(1)).alias("message_count"))
        .orderBy("iso_week")
    )


def mail_by_iso_year_week(headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recent messages per ISO year and week."""
    ts = F.col("sent_at")
    return (
        recent(headers, as_of)
        .groupBy(F.extract(F.lit("YEAROFWEEK"), ts).cast("int").alias("iso_year"), F.weekofyear(ts).cast("int").alias("iso_week"))
        .agg(F.count(F.lit(1)).alias("message_count"))
        .orderBy("iso_year", "iso_week")
    )


def mail_by_account_day(headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recent messages per account and day."""
    return (
        recent(headers, as_of)
        .groupBy("account_id", F.to_date("sent_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("message_count"))
    )


# ---------------------------------------------------------------- senders and subjects


def sender_domain(sender: Column) -> Column:
    """Lower-cased domain of the address in the last ``<...>`` of a From value, else of the value."""
    bracketed = F.regexp_extract(sender, r"^.*<([^<>]*)>", 1)
    address = F.when(sender.rlike(r"<[^<>]*>"), bracketed).otherwise(F.trim(sender))
    return F.when(address.contains("@"), F.lower(F.substring_index(address, "@", -1)))


def junk_sender_domains(headers: DataFrame) -> DataFrame:
    """Junk messages and accounts per sending domain (NULL when the address has none)."""
    return (
        headers.groupBy(sender_domain(F.col("sender")).alias("domain"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("account_id").alias("accounts"))
    )


def top_junk_domains(headers: DataFrame, k: int = 20, floor_share: float = 0.01) -> DataFrame:
    """Heavy-hitter domains: at most ``k``, each above ``floor_share`` of all junk messages.

    Counts come from one aggregation with map-side combine, so each task ships one partial
    count per domain it saw; the threshold is applied against the total of the same pass.
    """
    counts = headers.groupBy(sender_domain(F.col("sender")).alias("domain")).agg(
        F.count(F.lit(1)).alias("messages_estimate")
    )
    total = counts.agg(F.sum("messages_estimate")).scalar()
    return (
        counts.where(F.col("domain").isNotNull())
        .where(F.col("messages_estimate") > total * F.lit(floor_share))
        .orderBy(F.col("messages_estimate").desc(), F.col("domain"))
        .limit(k)
        .select("domain", "messages_estimate")
    )


def junk_subject_charsets(headers: DataFrame) -> DataFrame:
    """Messages per declared subject charset and encoding."""
    return headers.groupBy("charset", "encoding").agg(F.count(F.lit(1)).alias("messages"))


def repeated_subjects(headers: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Fully decoded subjects carried to at least ``min_accounts`` accounts."""
    return (
        headers.where(F.col("subject_full").isNotNull())
        .groupBy(F.col("subject_full").alias("subject"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("account_id").alias("accounts"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .where(F.col("accounts") >= min_accounts)
    )


# ---------------------------------------------------------------- the log


def _or_none(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


def log_records(headers: DataFrame) -> DataFrame:
    """One three-line record per message: subject, sender, date; NULL prints 'None'."""
    date_text = F.date_format(F.col("sent_at"), "yyyy-MM-dd HH:mm:ss")
    record = F.concat(
        F.lit("Тема: "), _or_none(F.col("subject")),
        F.lit("\nОт: "), _or_none(F.col("sender")),
        F.lit("\nДата: "), _or_none(date_text),
        F.lit("\n\n"),
    )
    return headers.select(*MESSAGE_KEYS, record.alias("record"))


# Records in one file of the log, which bounds what a task reads at once.
LOG_FILE_RECORDS = 200_000


def append_log(records: DataFrame, log_dir: str) -> None:
    """Append the records to ``log_dir`` as UTF-8 text files, never overwriting earlier runs."""
    body = F.expr("substring(record, 1, length(record) - 2)")
    writer = records.select(body.alias("value")).write.mode("append").option("lineSep", "\n\n")
    writer.option("maxRecordsPerFile", LOG_FILE_RECORDS).text(log_dir)


# A record ends at the first date line after its sender line; subjects and senders may hold line breaks.
LOG_RECORD = r"(?s)Тема: (.*?)\nОт: (.*?)\nДата: (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|None)\n\n"


def logged_mail(log: DataFrame) -> DataFrame:
    """Records of a text log and how often each stands in it: ``subject, sender, sent_at, records``.

    ``log`` has the whole text of one file in each row (``value``). What the log writes as 'None' is NULL.
    """
    record = F.explode(F.regexp_extract_all("value", F.lit(LOG_RECORD), F.lit(0))).alias("record")
    fields = log.select(record).select(
        *[F.nullif(F.regexp_extract("record", LOG_RECORD, k), F.lit("None")).alias(n) for k, n in enumerate(("subject", "sender", "sent"), 1)]
    )
    sent_at = F.to_timestamp_ntz("sent", F.lit("yyyy-MM-dd HH:mm:ss")).alias("sent_at")
    return fields.groupBy("subject", "sender", sent_at).agg(F.count(F.lit(1)).alias("records"))
