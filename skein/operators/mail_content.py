"""What messages say and carry: bodies, words, linked hosts and attached files, for junk and inbox mail.

Messages come from one or more tables and are told apart by ``source``. They are read in the scan stage, so
shuffles carry decoded text or digests and never whole messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.mail_content import letter_runs, linked_hosts, message_content
from skein.operators.mail import MESSAGE_KEYS, junk_folder, with_headers
from skein.session import cut_lineage, spread

SOURCE_KEYS = ["source", *MESSAGE_KEYS]
INBOX = "INBOX"


def _read(tables: dict[str, DataFrame], fields: list[str]) -> DataFrame:
    """``fields`` of every distinct message of the named tables; exported copies are identical."""
    read = [
        spread(mail).select(F.lit(name).alias("source"), *MESSAGE_KEYS, message_content("raw").alias("m"))
        for name, mail in tables.items()
    ]
    chosen = [m.select(*SOURCE_KEYS, *[f"m.{f}" for f in fields]) for m in read]
    return reduce(DataFrame.unionByName, chosen).dropDuplicates(SOURCE_KEYS)


def message_bodies(**tables: DataFrame) -> DataFrame:
    """``source, account_id, folder, message_id, content_type, body, error`` of each message; NULL body on error."""
    return _read(tables, ["content_type", "body", "error"])


def message_files(**tables: DataFrame) -> DataFrame:
    """One row per attached file of each message: ``sha256, size_bytes, file_name`` beside the message's keys."""
    return _read(tables, ["attachments"]).select(*SOURCE_KEYS, F.inline("attachments"))


def in_junk(messages: DataFrame, folders: DataFrame) -> DataFrame:
    """Messages that sit in their account's junk folder."""
    return messages.join(junk_folder(folders), ["account_id", "folder"], "left_semi").select(*messages.columns)


def junk_or_inbox(messages: DataFrame, folders: DataFrame) -> DataFrame:
    """Junk messages, and the rest of those in INBOX, told apart by ``is_junk``."""
    marked = junk_folder(folders).withColumn("junk", F.lit(True))
    known = messages.join(marked, ["account_id", "folder"], "left").withColumn("is_junk", F.col("junk").isNotNull())
    return known.where(F.col("is_junk") | (F.col("folder") == INBOX)).select(*messages.columns, "is_junk")


def link_report(bodies: DataFrame) -> DataFrame:
    """``host, links, messages, accounts``: links to each host, the messages with one, and their accounts.

    Accounts are counted by first adding up within each, so that a host in most of the mail is no hot key.
    """
    hosts = bodies.select("account_id", linked_hosts(F.col("body")).alias("hosts"))
    once = hosts.select("account_id", "hosts", F.explode(F.array_distinct("hosts")).alias("host"))
    links = F.size(F.filter("hosts", lambda h: h == F.col("host")))
    by_account = once.groupBy("host", "account_id").agg(F.sum(links).alias("links"), F.count(F.lit(1)).alias("messages"))
    return by_account.groupBy("host").agg(
        F.sum("links").alias("links"), F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("accounts")
    )


def word_shares(bodies: DataFrame) -> DataFrame:
    """In how many junk and inbox messages each word occurs, and their shares of all messages of the kind.

    ``bodies`` needs ``content_type, body, is_junk``; NULL bodies are left out. A share is NULL without messages.
    """
    bodies = bodies.where("body IS NOT NULL")
    words = F.array_distinct(letter_runs(F.col("body"), F.col("content_type")))
    kinds = {"junk": F.count_if("is_junk"), "inbox": F.count_if(~F.col("is_junk"))}
    counted = bodies.select("is_junk", F.explode(words).alias("word")).groupBy("word")
    counted = counted.agg(*[n.alias(f"{kind}_messages") for kind, n in kinds.items()])
    share = lambda kind, n: F.col(f"{kind}_messages") / F.nullif(bodies.agg(n).scalar(), F.lit(0))
    return counted.select("*", *[share(kind, n).alias(f"{kind}_share") for kind, n in kinds.items()])


def file_report(files: DataFrame) -> DataFrame:
    """One row per distinct file content: its size, how many names it had, and the messages and accounts with it."""
    return files.groupBy("sha256", "size_bytes").agg(
        F.count_distinct("file_name").alias("file_names"),
        F.count_distinct(F.struct(*SOURCE_KEYS)).alias("messages"),
        F.count_distinct("account_id").alias("accounts"),
    )


# ---------------------------------------------------------------- inbox messages like junk


def message_subjects(**tables: DataFrame) -> DataFrame:
    """``source, account_id, folder, message_id, subject`` of each message, all chunks of the subject decoded."""
    read = [with_headers(mail).select(F.lit(name).alias("source"), *MESSAGE_KEYS, F.col("subject_full").alias("subject")) for name, mail in tables.items()]
    return reduce(DataFrame.unionByName, read)


def _accounts_with(junk: DataFrame, trait: str) -> tuple[DataFrame, DataFrame]:
    """Accounts whose junk has each value of ``trait``: one row for each, and their number."""
    pairs = junk.select(trait, "account_id").distinct()
    return pairs, pairs.groupBy(trait).agg(F.count(F.lit(1)).alias("accounts"))


def missed_junk(subjects: DataFrame, files: DataFrame) -> DataFrame:
    """Inbox messages that share their subject or an attached file with junk of other accounts.

    Both inputs come with ``is_junk``. Returns ``source, account_id, message_id, subject, subject_accounts,
    file_accounts``: the other accounts with such junk, each once. NULL or empty subjects and empty files match
    nothing, and neither does an account's own junk.

    Messages never meet each other: they meet the number of accounts for their subject. Messages with the same
    files are looked up once, however many there are.
    """
    named = subjects.where("subject <> ''")
    owners, counts = _accounts_with(named.where("is_junk"), "subject")
    own = F.col("own").isNotNull().cast("bigint")
    by_subject = (
        named.where("NOT is_junk")
        .join(counts, "subject")
        .join(owners.withColumn("own", F.lit(True)), ["subject", "account_id"], "left")
        .select(*SOURCE_KEYS, (F.col("accounts") - own).alias("subject_accounts"))
    )
    filled = files.where("size_bytes > 0")
    holders, _ = _accounts_with(filled.where("is_junk"), "sha256")
    known = filled.where("NOT is_junk").join(holders.select("sha256").distinct(), "sha256", "left_semi")
    carried = (
        known.join(holders.withColumn("own", F.lit(True)), ["sha256", "account_id"], "left")
        .groupBy(*SOURCE_KEYS)
        .agg(F.array_sort(F.collect_set("sha256")).alias("files"), F.max(own).alias("own_junk"))
    )
    sets = carried.select("files").distinct().withColumn("sha256", F.explode("files")).join(holders, "sha256")
    sets = sets.groupBy("files", "account_id").agg(F.lit(1).alias("one")).groupBy("files").agg(F.count("one").alias("accounts"))
    by_file = carried.join(sets, "files").select(*SOURCE_KEYS, (F.col("accounts") - F.col("own_junk")).alias("file_accounts"))
    found = by_subject.join(by_file, SOURCE_KEYS, "full").na.fill(0, ["subject_accounts", "file_accounts"])
    return (
        subjects.where("NOT is_junk")
        .join(found.where("subject_accounts + file_accounts > 0"), SOURCE_KEYS)
        .select("source", "account_id", "message_id", "subject", "subject_accounts", "file_accounts")
    )


# ---------------------------------------------------------------- search

# Words are dealt into so many folders of the index; a search opens those of its words.
INDEX_PARTS = 64


def _index_part(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_PARTS)).cast("int")


def write_word_index(bodies: DataFrame, index_dir: str) -> None:
    """Write a word index of message bodies: ``words``, where each word occurs, and ``totals`` of all messages.

    Messages without a readable body are left out; those without a word count towards the totals.
    """
    words = letter_runs(F.col("body"), F.col("content_type"))
    read = cut_lineage(bodies.where("body IS NOT NULL").select(*SOURCE_KEYS, words.alias("words")))
    length = F.size("words").alias("length")
    # All words of a message are counted in the task that reads it; the shuffle carries distinct ones.
    found = read.select(*SOURCE_KEYS, length, F.explode("words").alias("word")).groupBy(*SOURCE_KEYS, "length", "word")
    parts = found.agg(F.count(F.lit(1)).alias("times")).withColumn("part", _index_part("word"))
    # Large parts are split over several tasks; sorted files let a search skip most row groups.
    parts = parts.hint("rebalance", "part").sortWithinPartitions("part", "word")
    parts.write.partitionBy("part").parquet(f"{index_dir}/words")
    totals = read.agg(F.count(F.lit(1)).alias("messages"), F.avg(length).alias("mean_length"))
    totals.write.parquet(f"{index_dir}/totals")


def search_mail(words: DataFrame, totals: DataFrame, asked: list[str], most: int = 100) -> DataFrame:
    """The ``most`` messages that match the ``asked`` words best by BM25, from a word index.

    Returns ``rank, source, account_id, folder, message_id, score``. Rare words weigh more, and further uses of
    a word add less and less, the more so in long messages. Equal scores rank by the message's keys.
    """
    asked = sorted({word.lower() for word in asked})
    wanted = words.where(F.col("part").isin(*[_index_part(F.lit(w)) for w in asked]) & F.col("word").isin(*asked))
    # One row for each word asked for.
    uses = wanted.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    every, mean = totals.select("messages").scalar(), totals.select("mean_length").scalar()
    n, times = F.col("n"), F.col("times")
    rarity = F.log(1 + (every - n + 0.5) / (n + 0.5))
    weight = rarity * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * F.col("length") / mean))
    scored = wanted.join(uses, "word").groupBy(*SOURCE_KEYS).agg(F.round(F.sum(weight), 6).alias("score"))
    order = [F.desc("score"), *SOURCE_KEYS]
    best = scored.orderBy(*order).limit(most)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *SOURCE_KEYS, "score")
