"""HTML card extraction, positional lists, reports and course histories."""

from __future__ import annotations

import pandas as pd
import pytest

from skein.functions.html_cards import PageExtractor, Selector, parse_html
from skein.operators import catalog as ops
from skein.plans import catalog as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["page_scan", "page_status_summary"])
def test_page_jobs_match_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), getattr(jobs, name.upper() + "_SQL"), sf001)


def _card(title_html: str = '<a class="course-card__title" href="/course/7/x"> T </a>', extra: str = "", tag: str = "li", cls: str = "course-cards__item") -> str:
    return (
        f'<{tag} class="wide {cls}">{title_html}<a class="course-card__author">Au</a><a class="course-card__author">Second</a>'
        '<span data-type="rating"><span>i</span><span>4.5</span></span>'
        '<span data-type="learners"><span>i</span><span>1K</span></span>'
        f'<span class="display-price__price_regular">100 ₽</span>{extra}</{tag}>'
    )


# A made-up page covering the markup the extractor must tolerate.
PAGE = (
    "<html><body><script>var t='<li class=\"course-cards__item\">x</li>'; if(a<b){document.write('</p>')}</script>"
    "<!-- <li class=\"course-cards__item\">commented</li> -->"
    '<section class="catalog-block-full-course-lists__tabpanel"><h1>\n В тренде  </h1><ul>'
    + _card('<a class="course-card__title" href="/course/7/x">\n  Big &amp; data  \n</a>')
    + _card(extra='<span data-type="certificate"></span><span class="display-price__price_discount"></span>')
    + _card(title_html="")
    + _card(title_html='<a class="course-card__title" href="/course/9/x"></a>')
    + '<li class="course-cards__item-ad">ad</li>'
    + '<li class="course-cards__item"><p>unclosed <a class="course-card__title">Open</a>'
    + '<li class="course-cards__item"><a class="course-card__title">Next</a>'
    + "</ul></section>"
    + '<section class="catalog-block-full-course-lists__tabpanel"><ul>' + _card(tag="div") + "</ul></section>"
)


def test_extractor_on_odd_markup():
    out = PageExtractor(with_markup=True).extract(PAGE)
    titles = [s["section_title"] for s in out["sections"]]
    assert titles == ["В тренде", None]
    cards = out["cards"]
    assert len(cards) == 7
    assert [c["title"] for c in cards] == ["Big & data", "T", None, "", "unclosed Open"[9:], "Next", "T"]
    assert cards[0]["title_trimmed"] == "Big & data" and cards[0]["course_id"] == 7
    assert cards[1]["has_certificate"] and cards[1]["discount"] == ""
    assert [c["section_pos"] for c in cards] == [0, 0, 0, 0, 0, 0, 1]
    assert cards[6]["is_li"] is False
    assert cards[0]["author"] == "Au" and cards[0]["rating"] == "4.5"
    assert cards[4]["card_html"].startswith('<li class="course-cards__item"><p>unclosed')
    assert "Next" not in cards[4]["card_html"]


def test_selector_forms():
    root = parse_html('<div><span data-type="rating"><span>a</span><span>b</span></span><p class="x y">t</p></div>')
    assert Selector('span[data-type="rating"] span:last-child').first(root).text() == "b"
    assert Selector("p.y").first(root).text() == "t"
    assert Selector(".x.y").first(root) is not None
    with pytest.raises(ValueError):
        Selector("div > p")


def test_lists_slices_and_report(spark):
    cards = spark.createDataFrame(
        [(1, pos, "t", None, None, None, None, None, None, pos % 2 == 0) for pos in range(24)]
        + [(2, pos, "t", None, None, None, None, None, None, False) for pos in range(8)],
        "page_id long, card_pos int, title string, author string, rating string, learners string, workload string,"
        " discount string, regular string, has_certificate boolean",
    )
    lists = ops.course_lists(cards).cache()
    per_page = {r.page_id: r["count"] for r in lists.groupBy("page_id").count().collect()}
    assert per_page == {1: 22, 2: 8}
    new = sorted((r.list_pos, r.card_pos) for r in lists.where("page_id = 1 AND list_name = 'new'").collect())
    assert new == [(i, 12 + i) for i in range(6)] + [(6 + i, 18 + i) for i in range(5)]
    report = ops.course_report(lists).where("page_id = 1 AND list_pos = 0 AND list_name = 'trending'").first().report
    assert report.split("\n") == [
        "=" * 30, "Название: t", "Автор: None", "Рейтинг: None", "Количество студентов: None",
        "Время прохождения: None", "Есть сертификат", "Цена: бесплатно", "=" * 30,
    ]


def test_cards_match_a_token_count(spark, sf001):
    import re

    pages = pd.read_parquet(f"{sf001}/catalog_pages.parquet").drop_duplicates("page_id")
    ok = pages[pages.status_code == 200]
    expected = {}
    for pid, html in zip(ok.page_id, ok.html):
        body = re.sub(r"<!--.*?-->", "", html or "", flags=re.S)
        body = re.sub(r"<script.*?</script>", "", body, flags=re.S)
        expected[pid] = sum(
            1 for m in re.finditer(r'class="([^"]*)"', body) if "course-cards__item" in m.group(1).split()
        )
    got = {r.page_id: r.card_count for r in jobs.cards_per_page(spark, sf001).collect()}
    assert got == expected


def test_history_and_changes_agree_with_a_direct_scan(spark, sf001):
    courses = jobs._course_table(spark, sf001).where("course_id IS NOT NULL").toPandas()
    courses = courses.sort_values(["course_id", "fetched_at", "page_id", "card_pos"])
    fields = ops.COURSE_FIELDS
    versions, changes = 0, 0
    for _, g in courses.groupby("course_id"):
        prev = None
        for row in g[fields].itertuples(index=False):
            cur = tuple(None if pd.isna(v) else v for v in row)
            if prev is None or cur != prev:
                versions += 1
            if prev is not None:
                changes += sum(a != b for a, b in zip(prev, cur))
            prev = cur
    assert jobs.course_history(spark, sf001).count() == versions
    assert jobs.course_snapshot_changes(spark, sf001).count() == changes
    hist = jobs.course_history(spark, sf001)
    assert hist.groupBy().sum("observations").first()[0] == len(courses)
