"""Jobs on what mail says and carries: each reads ``mail_raw`` or ``mail_mime``, and ``mail_folders`` for junk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein import session as sess
from skein.operators import mail_content as ops
from skein.sources.mail import load_mail, load_mail_folders

TABLES = ("mail_raw", "mail_mime")


def _bodies(spark: SparkSession, tables_dir: str, bodies_dir: str | None) -> DataFrame:
    sess.prepare(spark)
    if bodies_dir:
        return spark.read.parquet(bodies_dir)
    return ops.message_bodies(**{name: load_mail(spark, tables_dir, name) for name in TABLES})


def mail_body_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the decoded body of every message as a table and return it.

    The other jobs on bodies take that table's folder as ``bodies_dir`` and then decode nothing again.
    """
    out = output_dir or sess.job_dir(spark, "mail_body_text", tables_dir)
    _bodies(spark, tables_dir, None).write.mode("overwrite").parquet(f"{out}/bodies")
    return spark.read.parquet(f"{out}/bodies")


def junk_link_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, bodies_dir: str | None = None
) -> DataFrame:
    """Web hosts that junk mail links to, with links, messages and accounts.

    Also writes the decoded junk bodies, and lists the junk messages whose body can't be decoded with the reason.
    """
    out = output_dir or sess.job_dir(spark, "junk_link_report", tables_dir)
    junk = ops.in_junk(_bodies(spark, tables_dir, bodies_dir), load_mail_folders(spark, tables_dir))
    junk.write.mode("overwrite").parquet(f"{out}/bodies")
    written = spark.read.parquet(f"{out}/bodies")
    undecoded = written.where("body IS NULL").select(*ops.SOURCE_KEYS, "error")
    undecoded.write.mode("overwrite").parquet(f"{out}/undecoded")
    return ops.link_report(written.where("body IS NOT NULL"))


def junk_words(spark: SparkSession, tables_dir: str, bodies_dir: str | None = None) -> DataFrame:
    """In how many junk and inbox messages every word occurs, for filter rules."""
    bodies = ops.junk_or_inbox(_bodies(spark, tables_dir, bodies_dir), load_mail_folders(spark, tables_dir))
    # Counted three times: words and both totals.
    return ops.word_shares(sess.cut_lineage(bodies.select("content_type", "body", "is_junk")))


def junk_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files attached to junk mail by content, however they are named."""
    sess.prepare(spark)
    files = ops.message_files(mail_mime=load_mail(spark, tables_dir, "mail_mime"))
    return ops.file_report(ops.in_junk(files, load_mail_folders(spark, tables_dir)))


def missed_junk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox messages that other accounts filed as junk, told by subject or attached file."""
    sess.prepare(spark)
    mail, folders = {name: load_mail(spark, tables_dir, name) for name in TABLES}, load_mail_folders(spark, tables_dir)
    # Both are read several times; messages are parsed once.
    subjects = sess.cut_lineage(ops.junk_or_inbox(ops.message_subjects(**mail), folders))
    files = ops.message_files(**mail).select(*ops.SOURCE_KEYS, "sha256", "size_bytes")
    return ops.missed_junk(subjects, sess.cut_lineage(ops.junk_or_inbox(files, folders)))


SEARCH_WORDS = ("password", "пароль", "verify")


def mail_search(
    spark: SparkSession,
    tables_dir: str,
    words: tuple[str, ...] = SEARCH_WORDS,
    index_dir: str | None = None,
    bodies_dir: str | None = None,
) -> DataFrame:
    """Make all mail searchable and return the 100 messages that match ``words`` best.

    The word index goes to ``index_dir``, a new folder; :func:`search_index` answers further searches from it.
    """
    out = index_dir or sess.run_dir(spark, "mail_search")
    ops.write_word_index(_bodies(spark, tables_dir, bodies_dir), out)
    return search_index(spark, out, words)


def search_index(spark: SparkSession, index_dir: str, words: tuple[str, ...]) -> DataFrame:
    """Search the word index that :func:`mail_search` wrote; no message is read again."""
    read = lambda part: spark.read.parquet(f"{index_dir}/{part}")
    return ops.search_mail(read("words"), read("totals"), list(words))
