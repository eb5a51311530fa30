"""Column-level helpers for subjects, dates and HTML selectors."""

from __future__ import annotations

from pyspark.sql import functions as F

from skein.functions.html_cards import has_element, select_text
from skein.functions.mail_headers import decode_subject_column, parse_mail_date_column


def test_subject_and_date_columns(spark):
    df = spark.createDataFrame(
        [("Re: =?utf-8?Q?caf=C3=A9?=", "Fri, 05 Jan 2024 23:30:00 -0800"), (None, "soon")], "s string, d string"
    )
    rows = df.select(
        decode_subject_column(F.col("s")).alias("first"),
        decode_subject_column(F.col("s"), full=True).alias("full"),
        F.date_format(parse_mail_date_column(F.col("d")), "yyyy-MM-dd HH:mm:ss").alias("t"),
    ).collect()
    assert tuple(rows[0]) == ("Re: ", "Re: café", "2024-01-05 23:30:00")
    assert tuple(rows[1]) == (None, None, None)


def test_selector_columns(spark):
    # Made-up markup for the test.
    df = spark.createDataFrame([('<div><a class="t">\n Big\xa0 title </a><span data-type="certificate"></span></div>',), ("",)], "h string")
    rows = df.select(
        select_text(F.col("h"), "a.t").alias("raw"),
        select_text(F.col("h"), "a.t", collapse_blanks=True).alias("collapsed"),
        has_element(F.col("h"), 'span[data-type="certificate"]').alias("cert"),
    ).collect()
    assert tuple(rows[0]) == ("Big\xa0 title", "Big title", True)
    assert tuple(rows[1]) == (None, None, False)
