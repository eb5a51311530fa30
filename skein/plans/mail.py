"""Junk-mail jobs: each takes ``(spark, tables_dir)`` and reads ``mail_folders`` and ``mail_raw``.

``AS_OF`` is the moment the look-back window ends at; recent means sent at or after
``AS_OF`` minus 31 days, with no upper bound. Jobs take it as an argument so reruns repeat.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from skein import session as sess
from skein.operators import mail as ops
from skein.sources.mail import load_folder_captures, load_mail_folders, load_mail_raw

AS_OF = dt.datetime(2024, 2, 20, 0, 0, 0)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    sess.prepare(spark)
    return load_mail_folders(spark, tables_dir), load_mail_raw(spark, tables_dir)


def _all_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, raw = _inputs(spark, tables_dir)
    return ops.with_headers(raw)


def _junk_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders, raw = _inputs(spark, tables_dir)
    return ops.junk_headers(raw, folders)


# DuckDB statement of the junk-folder rule over the listing table.
JUNK_FOLDER_SQL = """
WITH first_line AS (
  SELECT account_id, arg_min(list_line, list_pos) AS line
  FROM mail_folders WHERE contains(list_line, '\\Junk') GROUP BY 1)
SELECT account_id, trim(substr(line, instr(line, ' "/" ') + 5), '"') AS folder
FROM first_line WHERE instr(line, ' "/" ') > 0
"""


def junk_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's junk folder name."""
    folders, _ = _inputs(spark, tables_dir)
    return ops.junk_folder(folders)


def accounts_without_junk_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts for which no junk folder can be found, with the reason."""
    folders, _ = _inputs(spark, tables_dir)
    return ops.accounts_without_junk_folder(folders)


ACCOUNTS_WITHOUT_JUNK_FOLDER_SQL = """
WITH a AS (
  SELECT account_id,
         arg_min(list_line, list_pos) FILTER (WHERE contains(list_line, '\\Junk')) AS line
  FROM mail_folders GROUP BY 1)
SELECT account_id, CASE WHEN line IS NULL THEN 'no_junk_line' ELSE 'no_delimiter' END AS reason
FROM a WHERE line IS NULL OR instr(line, ' "/" ') = 0
"""


def junk_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages in their account's junk folder."""
    folders, raw = _inputs(spark, tables_dir)
    return ops.junk_messages(raw, folders)


JUNK_MESSAGES_SQL = (
    JUNK_FOLDER_SQL.replace("SELECT account_id, trim", ", junk AS (SELECT account_id, trim", 1).replace(
        "WHERE instr(line, ' \"/\" ') > 0", "WHERE instr(line, ' \"/\" ') > 0)", 1
    )
    + """
SELECT DISTINCT m.account_id, m.folder, m.message_id, m.raw
FROM mail_raw m SEMI JOIN junk j ON m.account_id = j.account_id AND m.folder = j.folder
"""
)


def mail_header_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw Subject, From and Date of every message."""
    return ops.mail_header_fields(_all_headers(spark, tables_dir))


def decoded_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First decoded chunk of every subject."""
    return ops.decoded_subjects(_all_headers(spark, tables_dir))


def decoded_subjects_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subject decoded completely."""
    return ops.decoded_subjects_full(_all_headers(spark, tables_dir))


def parsed_mail_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-clock send time of every message."""
    return ops.parsed_mail_dates(_all_headers(spark, tables_dir))


def mail_iso_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO year, week and weekday of every dated message."""
    return ops.mail_iso_calendar(_all_headers(spark, tables_dir))


def mail_header_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose subject or date could not be decoded."""
    return ops.mail_header_errors(_all_headers(spark, tables_dir))


def recent_junk_mail(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Junk messages of the 31 days before ``as_of`` (and later), with decoded headers."""
    return ops.recent_junk_mail(_junk_headers(spark, tables_dir), as_of)


def junk_mail_by_day(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recent junk messages per day."""
    return ops.mail_by_day(_junk_headers(spark, tables_dir), as_of)


def junk_mail_by_account_day(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recent junk messages per account and day."""
    return ops.mail_by_account_day(_junk_headers(spark, tables_dir), as_of)


def junk_mail_by_iso_year_week(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recent junk messages per ISO year and week."""
    return ops.mail_by_iso_year_week(_junk_headers(spark, tables_dir), as_of)


def junk_sender_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk messages per sending domain."""
    return ops.junk_sender_domains(_junk_headers(spark, tables_dir))


def approx_top_junk_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter junk sending domains."""
    return ops.top_junk_domains(_junk_headers(spark, tables_dir))


def junk_subject_charsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk messages per declared subject charset and encoding."""
    return ops.junk_subject_charsets(_junk_headers(spark, tables_dir))


def repeated_junk_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact junk subjects seen in at least three accounts."""
    return ops.repeated_subjects(_junk_headers(spark, tables_dir))


def write_log(spark: SparkSession, headers: DataFrame, log_dir: str, stage_dir: str) -> DataFrame:
    """Stage this run's records as a keyed table, append them to ``log_dir``, return them."""
    ops.log_records(headers).write.mode("overwrite").parquet(stage_dir)
    records = spark.read.parquet(stage_dir)
    ops.append_log(records, log_dir)
    return records


def junk_mail_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append one record per junk message to the log folder; return this run's records."""
    out = output_dir or sess.job_dir(spark, "junk_mail_log", tables_dir)
    stage = f"{out}/runs/{uuid.uuid4().hex[:12]}"
    return write_log(spark, _junk_headers(spark, tables_dir), f"{out}/log", stage)


def junk_log_reload(spark: SparkSession, log_dir: str) -> DataFrame:
    """Load the text log in ``log_dir`` back into a table; ``records`` shows what was logged more than once."""
    sess.prepare(spark)
    return ops.logged_mail(spark.read.text(log_dir, wholetext=True))


def junk_folder_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which folder was each account's junk folder over time."""
    sess.prepare(spark)
    return ops.junk_folder_history(load_folder_captures(spark, tables_dir))


JUNK_FOLDER_HISTORY_SQL = r"""
WITH c AS (SELECT account_id, captured_at, arg_min(list_line, list_pos) FILTER (WHERE contains(list_line, '\Junk')) AS line
           FROM mail_folder_captures GROUP BY 1, 2),
f AS (SELECT account_id, captured_at, CASE WHEN contains(line, ' "/" ')
             THEN trim(substr(line, instr(line, ' "/" ') + 5), '"') END AS folder FROM c),
s AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(folder) OVER w IS NOT DISTINCT FROM folder THEN 0 ELSE 1 END AS starts
      FROM f WINDOW w AS (PARTITION BY account_id ORDER BY captured_at)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY captured_at) AS run FROM s)
SELECT account_id, any_value(folder) AS folder, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY account_id ORDER BY min(captured_at)) AS valid_to, count(*) AS captures
FROM r GROUP BY account_id, run
"""


def junk_mail_report(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, output_dir: str | None = None
) -> DataFrame:
    """The whole junk-mail job: log every junk message, count recent ones by day and ISO week.

    Junk headers are parsed once and written; the log and both counts read that table. An
    account without a usable junk folder simply contributes nothing.
    """
    out = output_dir or sess.job_dir(spark, "junk_mail_report", tables_dir)
    run = uuid.uuid4().hex[:12]
    _junk_headers(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/headers")
    headers = spark.read.parquet(f"{out}/headers")
    write_log(spark, headers, f"{out}/log", f"{out}/runs/{run}")
    ops.mail_by_day(headers, as_of).write.mode("overwrite").parquet(f"{out}/by_day")
    return ops.mail_by_week(headers, as_of)


def mail_archive_ingest(spark: SparkSession, archive_root: str, table_dir: str) -> DataFrame:
    """Ingest an archive of message files into a Parquet message table partitioned by account.

    One bad message never fails the job: decoding problems become NULL fields and an error text.
    """
    from skein.sources.mail import mail_scan

    sess.prepare(spark)
    table = ops.message_table(ops.with_headers(mail_scan(spark, archive_root)))
    # Each account's messages together, or every task would write a file for each of its accounts.
    table.hint("rebalance", "account_id").write.mode("overwrite").partitionBy("account_id").parquet(table_dir)
    return spark.read.parquet(table_dir).select(*ops.MESSAGE_KEYS, "subject", "sender", "sent_at", "error")
