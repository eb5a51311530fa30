"""Searches, filter misses, the reloaded log and junk folders over time, against brute force and by hand."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

from skein.operators import mail as headers
from skein.operators import mail_content as ops
from skein.plans import mail as mail_jobs
from skein.plans import mail_content as jobs
from skein.sources.mail import load_mail, load_mail_folders
from tests.oracle import assert_same

KEYS = "source string, account_id long, folder string, message_id long"
# Words of the made-up bodies below.
BODY_SCHEMA = f"{KEYS}, content_type string, body string, error string"


def test_misses_equal_brute_force(spark, sf0001):
    got = sorted(tuple(r) for r in jobs.missed_junk(spark, sf0001).collect())
    mail = {name: load_mail(spark, sf0001, name) for name in jobs.TABLES}
    junk_folder = {r["account_id"]: r["folder"] for r in headers.junk_folder(load_mail_folders(spark, sf0001)).collect()}
    traits = defaultdict(set)
    subjects = {tuple(r)[:4]: r["subject"] for r in ops.message_subjects(**mail).collect()}
    for key, subject in subjects.items():
        traits[key] |= {("subject", subject)} if subject else set()
    for r in ops.message_files(**mail).collect():
        traits[tuple(r)[:4]] |= {("file", r["sha256"])} if r["size_bytes"] else set()
    accounts = defaultdict(set)
    for (_, account, folder, _), found in traits.items():
        for trait in found:
            accounts[trait] |= {account} if folder == junk_folder.get(account) else set()
    expected = []
    for (source, account, folder, message), found in traits.items():
        if folder != "INBOX" or folder == junk_folder.get(account):
            continue
        others = {kind: set().union(*[accounts[t] for t in found if t[0] == kind]) - {account} for kind in ("subject", "file")}
        if others["subject"] or others["file"]:
            subject = subjects[source, account, folder, message]
            expected.append((source, account, message, subject, len(others["subject"]), len(others["file"])))
    assert got == sorted(expected) and got


def test_misses_by_hand(spark):
    sent = f"{KEYS}, subject string, is_junk boolean"
    subjects = [
        ("m", 1, "Spam", 1, "Win", True), ("m", 1, "INBOX", 2, "Win", False), ("m", 2, "INBOX", 3, "Win", False),
        ("m", 2, "INBOX", 4, "", False), ("m", 3, "Spam", 5, "", True), ("m", 2, "INBOX", 6, None, False),
        ("m", 3, "INBOX", 7, "hi", False),
    ]
    files = [
        ("m", 1, "Spam", 1, "a", 5, True), ("m", 2, "Spam", 8, "b", 5, True), ("m", 2, "Spam", 8, "none", 0, True),
        ("m", 2, "INBOX", 4, "a", 5, False), ("m", 2, "INBOX", 4, "b", 5, False), ("m", 3, "INBOX", 7, "a", 5, False),
        ("m", 3, "INBOX", 7, "b", 5, False), ("m", 3, "INBOX", 7, "b", 5, False), ("m", 2, "INBOX", 6, "none", 0, False),
    ]
    made = spark.createDataFrame(subjects, sent), spark.createDataFrame(files, f"{KEYS}, sha256 string, size_bytes long, is_junk boolean")
    assert sorted(tuple(r)[1:] for r in ops.missed_junk(*made).collect()) == [(2, 3, "Win", 1, 0), (2, 4, "", 0, 1), (3, 7, "hi", 0, 2)]
    assert ops.missed_junk(*[x.limit(0) for x in made]).count() == 0


def _best(bodies: list, asked: list[str]) -> list[tuple]:
    """BM25 scores by the plain formula."""
    read = {}
    for r in bodies:
        if r["body"] is not None:
            text = re.sub("<[^>]*>", " ", r["body"]) if r["content_type"] == "text/html" else r["body"]
            read[tuple(r)[:4]] = Counter(w.lower() for w in re.findall(r"[^\W\d_]+", text))
    mean = sum(c.total() for c in read.values()) / len(read)
    uses = {w: sum(w in c for c in read.values()) for w in asked}
    scores = {}
    for key, c in read.items():
        parts = [
            math.log(1 + (len(read) - uses[w] + 0.5) / (uses[w] + 0.5)) * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
            for w in asked
            if c[w]
        ]
        if parts:
            scores[key] = round(sum(parts), 6)
    return [(k, *key, s) for k, (key, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:100], 1)]


def test_search_equals_the_formula(spark, sf0001, scratch):
    jobs.mail_body_text(spark, sf0001, f"{scratch}/mail")
    bodies = spark.read.parquet(f"{scratch}/mail/bodies").collect()
    found = jobs.mail_search(spark, sf0001, index_dir=f"{scratch}/index", bodies_dir=f"{scratch}/mail/bodies")
    for result, asked in ((found, list(jobs.SEARCH_WORDS)), (jobs.search_index(spark, f"{scratch}/index", ("FREE",)), ["free"])):
        got, expected = [tuple(r) for r in result.collect()], _best(bodies, asked)
        assert [g[0] for g in got] == list(range(1, len(got) + 1)) and len(got) == len(expected)
        # The last digit of a score may differ, and with it the order of near ties.
        scores = {e[1:5]: e[5] for e in _best(bodies, asked)}
        assert all(abs(scores.get(g[1:5], g[5]) - g[5]) < 2e-6 for g in got)
        assert all(abs(g[5] - e[5]) < 2e-6 for g, e in zip(got, expected))


def test_search_of_odd_bodies(spark, scratch):
    rows = [
        ("m", 1, "a", 1, "text/plain", "Win win WIN", None), ("m", 1, "a", 2, "text/plain", "", None),
        ("m", 1, "a", 3, "text/html", "<win>lose</win>", None), ("m", 1, "a", 4, None, None, "lost"),
        ("m", 0, "a", 1, "text/plain", "win win win", None),
    ]
    bodies = spark.createDataFrame(rows, BODY_SCHEMA)
    ops.write_word_index(bodies, f"{scratch}/some")
    got = [tuple(r)[:5] for r in jobs.search_index(spark, f"{scratch}/some", ("WIN", "absent")).collect()]
    assert got == [(1, "m", 0, "a", 1), (2, "m", 1, "a", 1)]
    assert jobs.search_index(spark, f"{scratch}/some", ("absent",)).count() == 0


def test_log_is_loaded_back(spark, scratch):
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    sent = [
        ("plain", "a@b.example", at), ("plain", "a@b.example", at), (None, None, None), ("", " x ", at),
        ("two\nlines\n\nТема: in it", "a\nДата: soon\n\nb", at), ("Дата: None\n\nx", "y", None),
    ]
    rows = [(1, "Spam", k, *r) for k, r in enumerate(sent)]
    parsed = spark.createDataFrame(rows, "account_id long, folder string, message_id long, subject string, sender string, sent_at timestamp_ntz")
    for _ in range(2):
        headers.append_log(headers.log_records(parsed), scratch)
    got = Counter({tuple(r)[:3]: r["records"] for r in mail_jobs.junk_log_reload(spark, scratch).collect()})
    assert got == Counter(sent + sent)


def test_folder_history_matches_sql(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/odd"):
        assert_same(mail_jobs.junk_folder_history(spark, folder), mail_jobs.JUNK_FOLDER_HISTORY_SQL, folder)


def test_folder_history_by_hand(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    line = lambda name: f'(\\Junk) "/" "{name}"'
    names = [(0, line("Spam")), (20, line("Spam")), (40, line("Spam")), (41, line("Bulk")), (70, "() INBOX"), (71, "(\\Junk) x"), (99, line("Spam"))]
    rows = [(1, day(n), 2, text) for n, text in names] + [(1, day(0), 2, line("Spam")), (1, day(0), 3, line("Other")), (2, day(5), 0, "()")]
    captures = spark.createDataFrame(rows, "account_id long, captured_at timestamp_ntz, list_pos int, list_line string")
    got = sorted((tuple(r) for r in headers.junk_folder_history(captures).collect()), key=lambda r: (r[0], r[2]))
    assert got == [
        (1, "Spam", day(0), day(41), 3), (1, "Bulk", day(41), day(70), 1), (1, None, day(70), day(99), 2), (1, "Spam", day(99), None, 1),
        (2, None, day(5), None, 1),
    ]
