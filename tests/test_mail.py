"""Mail header decoding, junk-folder selection, recent counts and the log format."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skein.functions.mail_headers import decode_subject, first_headers, parse_header_block, parse_mail_date
from skein.operators import mail as ops
from skein.plans import mail as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["junk_folder", "accounts_without_junk_folder", "junk_messages"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_folder_jobs_match_sql(spark, data_root, name, sf):
    tables = f"{data_root}/{sf}"
    assert_same(getattr(jobs, name)(spark, tables), getattr(jobs, name.upper() + "_SQL"), tables)


@pytest.mark.parametrize(
    "raw,first,full",
    [
        (b"=?utf-8?Q?a?= =?utf-8?Q?b?=", "ab", "ab"),
        (b"Re: =?utf-8?Q?caf=C3=A9?=", "Re: ", "Re: café"),
        ("=?windows-1251?B?".encode() + base64.b64encode("Привет".encode("cp1251")) + b"?=", "Привет", "Привет"),
        ("=?koi8-r?B?".encode() + base64.b64encode("Скидка".encode("koi8_r")) + b"?=", "Скидка", "Скидка"),
        (b"=?x-unknown?B?YQ==?=", None, None),
        (b"plain subject", "plain subject", "plain subject"),
        ("Привет".encode("cp1251"), None, None),
        (b"", "", ""),
    ],
)
def test_subject_chunks(raw, first, full):
    got_first, got_full, error = decode_subject(raw)
    assert (got_first, got_full) == (first, full)
    assert (error is None) == (first is not None)


def test_missing_subject_is_an_error():
    assert decode_subject(None) == (None, None, "missing Subject header")


@given(st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"), min_size=1, max_size=40))
@settings(max_examples=60, deadline=None)
def test_encoded_word_round_trip(text):
    word = b"=?utf-8?B?" + base64.b64encode(text.encode()) + b"?="
    assert decode_subject(word)[1] == text


@pytest.mark.parametrize(
    "value,want",
    [
        ("Fri, 05 Jan 2024 23:30:00 -0800", dt.datetime(2024, 1, 5, 23, 30)),
        ("5 Jan 2024 23:30 GMT", dt.datetime(2024, 1, 5, 23, 30)),
        ("Fri, 5 Jan 24 23:30:00 +0000 (UTC)", dt.datetime(2024, 1, 5, 23, 30)),
        ("Sat, 1 Jan 75 01:02:03 +0100", dt.datetime(1975, 1, 1, 1, 2, 3)),
        ("01-05-2024", dt.datetime(2024, 1, 5)),
        ("1-5-2024", dt.datetime(2024, 1, 5)),
        (None, None), ("", None), ("soon", None), ("2024-01-05", None), ("32 Jan 2024 10:00:00 +0000", None),
    ],
)
def test_mail_dates(value, want):
    assert parse_mail_date(value) == want


def test_headers_first_occurrence_any_case_unfolded():
    # Made-up message headers for the test.
    block = b"subject: first\r\n part\r\nSUBJECT: second\r\nFrom:  Someone <a@b.example>\r\nDate: 1-5-2024\r\n\r\nbody: x"
    h = first_headers(block)
    assert h["subject"] == b"first part"
    assert h["from"] == b" Someone <a@b.example>"
    parsed = parse_header_block(block.decode("latin-1"))
    assert parsed["sent_at"] == "2024-01-05 00:00:00" and parsed["subject"] == "first part"


FOLDERS = [
    (1, 0, '(\\HasNoChildren) "/" "INBOX"'),
    (1, 1, '(\\HasNoChildren \\Junk) "/" "Spam"'),
    (1, 2, '(\\Junk) "/" "Old"'),
    (2, 0, '(\\HasNoChildren) "/" "INBOX"'),
    (2, 1, '(\\HasNoChildren) "/" "Spam"'),
    (3, 1, '(\\Junk) "." INBOX.Junk'),
    (4, 3, '(\\Junk \\HasNoChildren) "/" "&BCEEPwQwBDw-"'),
    (4, 3, '(\\Junk \\HasNoChildren) "/" "&BCEEPwQwBDw-"'),
]


def test_junk_folder_rules(spark):
    folders = spark.createDataFrame(FOLDERS, "account_id long, list_pos int, list_line string")
    assert sorted(map(tuple, ops.junk_folder(folders).collect())) == [(1, "Spam"), (4, "&BCEEPwQwBDw-")]
    reasons = dict(map(tuple, ops.accounts_without_junk_folder(folders).collect()))
    assert reasons == {2: "no_junk_line", 3: "no_delimiter"}


def _message(subject: str | None, date: str | None, sender: str = "S <s@x.example>") -> bytes:
    # Made-up message for the test.
    lines = [f"From: {sender}"]
    if subject is not None:
        lines.append(f"Subject: {subject}")
    if date is not None:
        lines.append(f"Date: {date}")
    return ("\r\n".join(lines) + "\r\n\r\nbody\r\n").encode()


def test_recent_window_bounds_and_log(spark, scratch):
    as_of = dt.datetime(2024, 2, 10, 12, 0, 0)
    rows = [
        (1, "Spam", 1, _message("at cutoff", "Wed, 10 Jan 2024 12:00:00 +0000")),
        (1, "Spam", 2, _message("just before", "Wed, 10 Jan 2024 11:59:59 +0000")),
        (1, "Spam", 3, _message("after as_of", "Fri, 01 Mar 2024 00:00:00 +0000")),
        (1, "Spam", 4, _message(None, "soon")),
        (1, "Spam", 4, _message(None, "soon")),
    ]
    raw = spark.createDataFrame(rows, "account_id long, folder string, message_id long, raw binary")
    headers = ops.with_headers(raw)
    assert sorted(r.message_id for r in ops.recent(headers, as_of).collect()) == [1, 3]
    records = {r.message_id: r.record for r in ops.log_records(headers).collect()}
    assert len(records) == 4
    assert records[4] == "Тема: None\nОт: S <s@x.example>\nДата: None\n\n"
    ops.append_log(ops.log_records(headers), f"{scratch}/log")
    ops.append_log(ops.log_records(headers), f"{scratch}/log")
    text = "".join(r.value for r in spark.read.text(f"{scratch}/log", wholetext=True).collect())
    assert text.count("Тема: ") == 8 and text.count("\n\n") == 8


def test_iso_calendar(spark):
    df = spark.createDataFrame([("2024-12-30 10:00:00",), ("2021-01-03 10:00:00",)], "t string").select(
        *ops.iso_calendar(F.to_timestamp_ntz("t"))
    )
    assert [tuple(r) for r in df.collect()] == [(2025, 1, 1), (2020, 53, 7)]


def test_sender_domain(spark):
    df = spark.createDataFrame(
        [('"A" <x@Mail.Example>',), ("bare@host.example ",), ("no address",), (None,), ("a <b> <c@d.example>",)], "s string"
    )
    assert [r[0] for r in df.select(ops.sender_domain(F.col("s"))).collect()] == [
        "mail.example", "host.example", None, None, "d.example"
    ]


def test_top_domains_law(spark, sf001):
    headers = jobs._junk_headers(spark, sf001).cache()
    exact = {r.domain: r.messages for r in ops.junk_sender_domains(headers).collect()}
    n = sum(exact.values())
    top = {r.domain: r.messages_estimate for r in jobs.approx_top_junk_domains(spark, sf001).collect()}
    assert len(top) <= 20
    assert all(d in top for d, c in exact.items() if d is not None and c > n / 20)
    assert all(abs(top[d] - exact[d]) <= n / 100 and exact[d] > n / 100 for d in top)


def test_ingested_archive_has_few_files_for_each_account(spark, scratch):
    import glob
    import os

    from skein.plans.mail import mail_archive_ingest

    for account in range(3):
        os.makedirs(f"{scratch}/archive/account_id={account}/folder=INBOX")
        for k in range(40):
            with open(f"{scratch}/archive/account_id={account}/folder=INBOX/{k}.eml", "wb") as out:
                out.write(b"Subject: made up for this test\r\n\r\n")
    assert mail_archive_ingest(spark, f"{scratch}/archive", f"{scratch}/table").count() == 120
    assert len(glob.glob(f"{scratch}/table/account_id=*/*.parquet")) == 3


def test_small_message_files_are_read_by_few_tasks(spark, scratch):
    import os

    from skein.sources.mail import mail_scan

    os.makedirs(f"{scratch}/account_id=1/folder=INBOX")
    for k in range(600):
        with open(f"{scratch}/account_id=1/folder=INBOX/{k}.eml", "wb") as out:
            out.write(b"Subject: made up for this test\r\n\r\n")
    messages = mail_scan(spark, scratch)
    assert messages.count() == 600
    assert messages.rdd.getNumPartitions() <= 10
