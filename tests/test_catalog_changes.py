"""Change feeds and chosen fields on pages made up for the tests, with expected rows by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from skein.operators import catalog as ops
from skein.operators.sequence import BLOCK, consecutive_pairs
from skein.plans import catalog as jobs

PAGES = "page_id long, url string, fetched_at timestamp_ntz, status_code int, html string"


def _card(course: int, price: str = "100", learners: str = "950", more: str = "", tag: str = "li") -> str:
    return (
        f'<{tag} class="course-cards__item"><a class="course-card__title" href="/course/{course}/x">\n Course {course} </a>'
        f'<span class="display-price__price_regular">{price}</span>'
        f'<span data-type="learners"><span>i</span><span>{learners}</span></span>{more}</{tag}>'
    )


def _section(title: str, *cards: str) -> str:
    return f'<section class="catalog-block-full-course-lists__tabpanel"><h1> {title} </h1>{"".join(cards)}</section>'


def _at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12)


TRENDING, NEW = "В тренде", "Новые курсы"
ROWS = [
    (1, "u", _at(1), 200, _section(TRENDING, _card(1), _card(2, "50", "1.2K"), _card(2)) + _section(NEW, _card(9))),
    (3, "u", _at(3), 200, _section(TRENDING, _card(3), _card(2)) + _section(TRENDING, _card(4))),
    (3, "u", _at(3), 200, _section(TRENDING, _card(3), _card(2)) + _section(TRENDING, _card(4))),
    # No trending section, then an empty one, then an unparsed fetch.
    (2, "u", _at(4), 200, _section(NEW, _card(1, ""))),
    (5, "u", _at(5), 200, _section(TRENDING)),
    (6, "u", _at(6), 503, _section(TRENDING, _card(1))),
    (7, "u", _at(7), 200, _section(TRENDING, _card(1, "100", "12K", "<p> two\n words <p>"), _card(2, learners="many", tag="div"))),
    (8, "v", _at(2), 200, _section(TRENDING, _card(8))),
    (9, "v", _at(2), None, None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("catalog"))
    spark.createDataFrame(ROWS, PAGES).write.parquet(f"{folder}/catalog_pages.parquet")
    return folder


def test_trending_list_changes(spark, tables):
    got = jobs.trending_list_changes(spark, tables).collect()
    assert sorted((r["page_id"], r["course_id"], r["change"]) for r in got) == [
        (3, 1, "left"), (3, 3, "entered"), (3, 4, "entered"), (5, 2, "left"), (5, 3, "left"), (5, 4, "left"),
        (7, 1, "entered"), (7, 2, "entered"),
    ]
    assert {(r["url"], r["fetched_at"]) for r in got if r["page_id"] == 5} == {("u", _at(5))}


def test_changes_lead_from_first_list_to_last(spark, sf001):
    parsed = ops.parsed_pages(spark.read.parquet(f"{sf001}/catalog_pages.parquet")).cache()
    lists: dict[str, list] = {}
    for r in parsed.select("url", "fetched_at", "page_id", "sections.section_title", "cards").collect():
        if TRENDING in r["section_title"]:
            courses = {c["course_id"] for c in r["cards"] if c["section_title"] == TRENDING} - {None}
            lists.setdefault(r["url"], []).append((r["fetched_at"], r["page_id"], courses))
    expected = set()
    for fetches in lists.values():
        fetches.sort(key=lambda f: f[:2])
        for (_, _, before), (_, page, now) in zip(fetches, fetches[1:]):
            expected |= {(page, c, "entered") for c in now - before} | {(page, c, "left") for c in before - now}
    got = [(r["page_id"], r["course_id"], r["change"]) for r in ops.list_changes(parsed).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_price_changes(spark, tables):
    got = jobs.course_price_changes(spark, tables).collect()
    assert sorted((r["page_id"], r["card_pos"], r["course_id"], r["old_price"], r["new_price"]) for r in got) == [
        (1, 2, 2, "50", "100"), (2, 0, 1, "100", "бесплатно"), (7, 0, 1, "бесплатно", "100"),
    ]


def test_pairs_cross_blocks_in_one_shuffle(spark):
    n = 2 * BLOCK + 1
    numbered = spark.range(n + 1).selectExpr("if(id = 0, 2, 1) AS k", "greatest(id - 1, 0) AS seq", "nullif(id, 5) AS v")
    pairs = consecutive_pairs(numbered, ["k"])
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    value = lambda seq: None if seq == 4 else seq + 1
    assert sorted((r["k"], r["seq"], r["v"], r["prev"]["v"]) for r in pairs.collect()) == [
        (1, i, value(i), value(i - 1)) for i in range(1, n)
    ]


def test_history_versions(spark):
    # Course 1 changes its price on the border of a block; course 2 has an unknown title for a while.
    seen = spark.range(BLOCK + 10).selectExpr(
        "id AS page_id", "timestamp_ntz '2024-01-01' + make_interval(0, 0, 0, 0, 0, id) AS fetched_at", "0 AS card_pos",
        "1L AS course_id", "'a' AS title", f"if(id < {BLOCK}, '10', '20') AS price",
    )
    titles = [(1, 2, "b"), (2, 2, None), (3, 2, None), (4, 2, "b"), (5, None, "c"), (6, 3, None)]
    more = spark.createDataFrame(
        [(p, _at(p), 0, c, t, None) for p, c, t in titles],
        "page_id long, fetched_at timestamp_ntz, card_pos int, course_id long, title string, price string",
    )
    courses = seen.union(more).selectExpr(
        "*", "NULL :: string AS author", "NULL :: string AS rating", "NULL :: string AS learners", "NULL :: string AS workload", "true AS has_certificate"
    )
    got = ops.course_history(courses).select("course_id", "version", "title", "price", "valid_from", "valid_to", "observations")
    first = dt.datetime(2024, 1, 1)
    change = first + dt.timedelta(minutes=BLOCK)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, 1, "a", "10", first, change, BLOCK), (1, 2, "a", "20", change, None, 10),
        (2, 1, "b", None, _at(1), _at(2), 1), (2, 2, None, None, _at(2), _at(4), 2), (2, 3, "b", None, _at(4), None, 1),
        (3, 1, None, None, _at(6), None, 1),
    ]


def test_learner_growth(spark, tables):
    got = {r["course_id"]: tuple(r)[1:] for r in jobs.course_learner_growth(spark, tables).collect()}
    assert got[1] == (_at(1), _at(7), 950, 12000, 11050)
    # The last text is no number, so the observation before counts.
    assert got[2] == (_at(1), _at(3), 1200, 950, -250)
    assert got[8] == (_at(2), _at(2), 950, 950, 0)


def test_learner_texts(spark):
    texts = ["950", "12.3K", "1.234K", "1.2345K", "K", "1,2K", "12k", " 5", "", None, "9" * 30]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(ops.learner_count(ops.F.col("t"))).collect()
    assert [r[0] for r in rows] == [950, 12300, 1234] + [None] * 8


def test_featured_titles_of_both_lists(spark, tables):
    got = [tuple(r) for r in jobs.featured_titles(spark, tables).where("page_id IN (1, 7)").collect()]
    assert sorted(got) == [
        (1, 0, 0, TRENDING, "Course 1"), (1, 1, 0, TRENDING, "Course 2"), (1, 2, 0, TRENDING, "Course 2"),
        (1, 3, 1, NEW, "Course 9"), (7, 0, 0, TRENDING, "Course 1"),
    ]


def test_chosen_fields(spark, tables):
    got = [tuple(r) for r in jobs.card_chosen_fields(spark, tables).where("page_id IN (2, 7)").collect()]
    assert sorted(got) == [(2, 0, None, "", None), (7, 0, "two words", "100", None), (7, 1, None, "100", None)]
    with pytest.raises(ValueError):
        jobs.card_chosen_fields(spark, tables, {"wrong": "div > p"})


def test_sections_by_several_titles(spark, tables):
    parsed = ops.parsed_pages(spark.read.parquet(f"{tables}/catalog_pages.parquet"))
    titles = lambda *t: sorted((r["page_id"], r["section_pos"]) for r in ops.titled_sections(parsed, *t).collect())
    assert titles(NEW) == [(1, 1), (2, 0)]
    assert titles(NEW, TRENDING) == [(1, 0), (1, 1), (2, 0), (3, 0), (3, 1), (5, 0), (7, 0), (8, 0)]


def test_missing_fields_and_all_titles(spark, tables):
    missing = {(r["page_id"], r["card_pos"], r["field"]) for r in jobs.card_missing_fields(spark, tables).where("page_id = 2").collect()}
    assert missing == {(2, 0, f) for f in ("author", "rating", "workload", "discount")}
    # Cards that are no list items have no title there.
    assert [tuple(r) for r in jobs.all_card_titles(spark, tables).where("page_id = 7").collect()] == [(7, 0, "Course 1")]


def test_cards_are_counted_before_copies_are_dropped(spark, tables):
    got = jobs.cards_per_page(spark, tables)
    assert {r["page_id"]: r["card_count"] for r in got.collect()} == {1: 4, 2: 1, 3: 3, 5: 0, 7: 2, 8: 1}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "cards" not in plan[: plan.index("Exchange")]


def test_breakthroughs(spark):
    hour = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)
    rows = [
        # Rose after 47 hours; its latest title stands in another section.
        (1, hour(0), 0, NEW, 1, "old"), (2, hour(47), 0, TRENDING, 1, "mid"), (3, hour(60), 5, "x", 1, "b"), (3, hour(60), 4, None, 1, "a"),
        # Trending first, at once, never, and without an id.
        (1, hour(0), 1, TRENDING, 2, "t"), (2, hour(1), 1, NEW, 2, "t"), (1, hour(0), 2, NEW, 3, "t"), (1, hour(0), 3, TRENDING, 3, "t"),
        (1, hour(0), 6, NEW, 4, "t"), (1, hour(0), 7, NEW, None, "t"), (2, hour(9), 7, TRENDING, None, "t"),
    ]
    courses = spark.createDataFrame(
        rows, "page_id long, fetched_at timestamp_ntz, card_pos int, section_title string, course_id long, title string"
    )
    assert [tuple(r) for r in ops.breakthroughs(courses).collect()] == [(1, "a", hour(0), hour(47), 1)]
    assert ops.breakthroughs(courses.limit(0)).count() == 0
