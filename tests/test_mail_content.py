"""Bodies, links, words and attachments on messages made up for the tests, with expected rows by hand."""

from __future__ import annotations

import hashlib

import pytest

from skein.functions.mail_content import read_message
from skein.operators import mail as headers
from skein.operators import mail_content as ops
from skein.plans import mail_content as jobs

MAIL = "account_id long, folder string, message_id long, raw binary"


def _message(*lines: str | bytes) -> bytes:
    return b"\r\n".join(x if isinstance(x, bytes) else x.encode() for x in lines)


MIXED = _message(
    "Subject: made up", 'content-type: MULTIPART/mixed; boundary="out"', "", "preamble, no text of the message",
    "--out", "Content-Type: text/plain", 'Content-Disposition: ATTACHMENT; filename="a.txt"', "", "file text",
    "--out", "Content-Type: multipart/alternative; boundary=in", "",
    "--in", "Content-Type: text/html; charset=utf-8", "", "<p>rich</p>",
    "--in", 'Content-Type: Text/Plain; charset="KOI8-R"', "Content-Transfer-Encoding: BASE64", "", "xMEgDQrExdTBDQo=", "--in--",
    "--out", "Content-Disposition: attachment", "Content-Transfer-Encoding: base64", "", "ZmlsZSB0ZXh0", "--out--", "",
)


@pytest.mark.parametrize(
    "raw, expected",
    [
        (MIXED, ("text/plain", "да \nдета", None)),
        (_message("Subject: x", "", "  plain\r\nlines  "), ("text/plain", "plain\nlines", None)),
        (_message("Content-Type: text/plain", "", ""), ("text/plain", "", None)),
        (_message("Content-Type: text/html", "Content-Transfer-Encoding: quoted-printable", "", "a=3Db=", "c"), ("text/html", "a=bc", None)),
        (_message("Content-Type: text/plain; charset=x-none", "", "a"), ("text/plain", None, "unknown charset x-none")),
        (_message("Content-Type: text/plain", "", b"\xff"), ("text/plain", None, "bytes that are invalid in utf-8")),
        (_message("Content-Type: image/png", "", "x"), (None, None, "no text part")),
        # The closing boundary is missing.
        (_message("Content-Type: multipart/mixed; boundary=b", "", "--b", "", "open end"), ("text/plain", "open end", None)),
    ],
)
def test_bodies(raw, expected):
    got = read_message(raw)
    assert (got["content_type"], got["body"], got["error"]) == expected


@pytest.mark.parametrize("raw", [None, b"", b"\x00\xff", b"Content-Type: \xff/\xff; charset*=\xff\r\n\r\nx", MIXED[:300]])
def test_no_message_fails(raw):
    assert set(read_message(raw)) == {"content_type", "body", "error", "attachments"}


def test_attachments_by_content():
    digest = hashlib.sha256(b"file text").hexdigest()
    assert read_message(MIXED)["attachments"] == [
        {"sha256": digest, "size_bytes": 9, "file_name": "a.txt"}, {"sha256": digest, "size_bytes": 9, "file_name": None},
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("mail"))
    lines = [(1, 0, '(\\Junk) "/" "Spam"'), (2, 0, '(\\Junk) "/" Junk'), (3, 0, '() "/" INBOX')]
    html = lambda text: _message("Content-Type: text/html", "", text)
    raw = [
        (1, "Spam", 1, html("<a href='HTTPS://Bad.example/x'>Win</a> http://bad.example http://")),
        (1, "Spam", 1, html("<a href='HTTPS://Bad.example/x'>Win</a> http://bad.example http://")),
        (2, "Junk", 1, _message("Subject: x", "", "WIN <now> http://bad.example:80 https://two.example")),
        (2, "Junk", 2, _message("Content-Type: text/plain; charset=none", "", "http://lost.example")),
        (3, "INBOX", 1, _message("Subject: x", "", "win nothing")),
        (1, "Sent", 1, _message("Subject: x", "", "unused http://unused.example")),
    ]
    mime = [(1, "Spam", 9, MIXED), (2, "Junk", 9, MIXED.replace(b"a.txt", b"b.txt")), (2, "Junk", 9, MIXED.replace(b"a.txt", b"b.txt")), (3, "INBOX", 9, MIXED)]
    for name, rows, schema in (
        ("mail_folders", lines, "account_id long, list_pos int, list_line string"), ("mail_raw", raw, MAIL), ("mail_mime", mime, MAIL),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_link_report(spark, tables, tmp_path):
    got = jobs.junk_link_report(spark, tables, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [("bad.example", 3, 2, 2), ("two.example", 1, 1, 1)]
    assert [r["error"] for r in spark.read.parquet(f"{tmp_path}/undecoded").collect()] == ["unknown charset none"]


def test_words_of_junk_and_inbox(spark, tables, tmp_path):
    jobs.mail_body_text(spark, tables, str(tmp_path))
    for bodies in (None, f"{tmp_path}/bodies"):
        got = {r["word"]: tuple(r)[1:] for r in jobs.junk_words(spark, tables, bodies).collect()}
        # Four junk bodies and two others; markup counts in plain text only.
        assert got["win"] == (2, 1, 0.5, 0.5) and got["now"] == (1, 0, 0.25, 0.0)
        assert got["дета"] == (2, 1, 0.5, 0.5) and got["nothing"] == (0, 1, 0.0, 0.5)
        assert "href" not in got and "unused" not in got and "lost" not in got


def test_attachment_report(spark, tables):
    got = [tuple(r)[1:] for r in jobs.junk_attachments(spark, tables).collect()]
    assert got == [(9, 2, 2, 2)]


def test_no_junk_no_shares(spark):
    none = spark.createDataFrame([("text/plain", "hello", False)], "content_type string, body string, is_junk boolean")
    assert [tuple(r) for r in ops.word_shares(none).collect()] == [("hello", 0, 1, None, 1.0)]


def test_whole_messages_are_never_shuffled(spark, tables):
    """With broadcast joins off, no exchange carries the raw messages."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw, folders = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("mail_mime", "mail_folders"))
        plans = {
            "headers": headers.junk_headers(raw, folders),
            "bodies": ops.in_junk(ops.message_bodies(mail=raw), folders),
            "files": ops.file_report(ops.in_junk(ops.message_files(mail=raw), folders)),
        }
        for name, df in plans.items():
            stack, exchanges = [df._jdf.queryExecution().executedPlan().initialPlan()], 0
            while stack:
                node = stack.pop()
                children = [node.children().apply(k) for k in range(node.children().size())]
                if "Exchange" in node.nodeName():
                    exchanges += 1
                    carried = [node.output().apply(k).name() for k in range(node.output().size())]
                    assert "raw" not in carried, name
                stack += children
            assert exchanges, name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
