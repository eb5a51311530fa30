"""Merges that must not skip input, and malformed input that must not fail a job."""

from __future__ import annotations

from pyspark.sql import functions as F

from skein.functions.html_cards import parse_html
from skein.functions.mail_headers import decode_subject
from skein.plans import merges
from skein.sources.mail import mail_scan

# Invented log rows: id, user, session, type, time, amount.
LOG = "event_id long, user_id long, session_id string, event_type string, timestamp string, amount double"


def test_batches_in_folders_of_the_same_name_both_count(spark, scratch):
    for day in ("01", "02"):
        row = [(int(day), 1, "s", "view", f"{day}-Jan-2024 10:00", None)]
        spark.createDataFrame(row, LOG).write.parquet(f"{scratch}/2024-01-{day}/part")
    paths = [f"{scratch}/2024-01-01/part", f"{scratch}/2024-01-02/part"]
    assert merges.merge_daily_activity(spark, paths, f"{scratch}/daily").count() == 2
    assert merges.merge_sessions(spark, paths, f"{scratch}/sessions").first()["events"] == 2


def test_new_pages_of_a_merged_month_appear_and_late_copies_do_not_count(spark, sf0001, scratch):
    pages = spark.read.parquet(f"{sf0001}/catalog_pages.parquet").dropDuplicates(["page_id"])
    half = pages.where(F.col("page_id") % 2 == 0)
    half.write.parquet(f"{scratch}/some/catalog_pages.parquet")
    pages.write.parquet(f"{scratch}/all/catalog_pages.parquet")
    pages.unionByName(half).write.parquet(f"{scratch}/copies/catalog_pages.parquet")
    merges.catalog_course_upsert(spark, f"{scratch}/some", f"{scratch}/t")
    grown = merges.catalog_course_upsert(spark, f"{scratch}/all", f"{scratch}/t")
    once = merges.catalog_course_upsert(spark, f"{scratch}/all", f"{scratch}/u")
    assert sorted(map(str, grown.collect())) == sorted(map(str, once.collect()))
    late = merges.catalog_course_upsert(spark, f"{scratch}/copies", f"{scratch}/t")
    assert sorted(map(str, late.collect())) == sorted(map(str, once.collect()))


def test_subjects_in_impossible_charsets_are_reported():
    # Deliberately corrupted encoded words.
    for subject in (b"=?undefined?Q?x?=", b"=?a\0b?Q?x?=", b"=?utf-7?Q?+2AA-?="):
        first, full, error = decode_subject(subject)
        assert first is None and full is None and error, subject


def test_stray_message_file_is_left_out(spark, scratch):
    import os

    for name in ("account_id=1/folder=Spam/7.eml", "notes/readme.eml"):
        path = f"{scratch}/{name}"
        os.makedirs(os.path.dirname(path))
        with open(path, "wb") as f:
            f.write(b"Subject: x\r\n\r\n")
    assert [(r.account_id, r.message_id) for r in mail_scan(spark, scratch).collect()] == [(1, 7)]


def test_markup_cut_off_at_the_end_leaves_no_text():
    def text(element):
        return "".join(c if isinstance(c, str) else text(c) for c in element.children)

    for cut in ("</a", "<b class=", "<!-- half a > comment"):
        assert text(parse_html(f'<a class="t">abc{cut}')) == "abc"
