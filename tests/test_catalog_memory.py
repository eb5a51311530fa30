"""Parsing of catalog pages in bounded memory, and its way for plain markup."""

from __future__ import annotations

from skein.functions import html_cards
from skein.operators import catalog as ops

PAGE = (
    '<!doctype html><html><head><title>A &amp; B</title><script>if (a<b) {}</script></head><body>'
    '<section class="catalog-block-full-course-lists__tabpanel"><h1> В тренде </h1><ul>'
    '<li class="course-cards__item"><a class="course-card__title" href="/course/7/">One &lt;1&gt;</a>'
    '<li class="course-cards__item"><a class="course-card__title" href="/course/8/">Two</a></ul></section></body></html>'
)


def _pages(spark):
    rows = [(k, PAGE, 200) for k in range(3)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, status_code int")
    return pages.selectExpr("page_id", "'u' AS url", "timestamp_ntz'2024-01-01 00:00:00' AS fetched_at", "status_code", "html")


def test_pages_reach_the_parser_in_small_batches(spark):
    """Arrow hands over 10,000 pages at once, with all that was found in them."""
    for found in (ops.parsed_pages(_pages(spark)), ops.chosen_card_fields(_pages(spark), {"text": "a"})):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "Arrow" not in plan
    cards = ops.page_cards(ops.parsed_pages(_pages(spark), with_markup="cards")).orderBy("page_id", "card_pos").collect()
    assert [(c.page_id, c.title, c.course_id) for c in cards[:2]] == [(0, "One <1>", 7), (0, "Two", 8)]
    assert len(cards) == 6 and all(c.card_html.startswith("<li") for c in cards)


def test_trending_sections_carry_no_markup_of_cards(spark, scratch):
    from skein.plans.catalog import trending_sections

    _pages(spark).write.parquet(f"{scratch}/catalog_pages.parquet")
    sections = trending_sections(spark, scratch).collect()
    assert [s.section_html[:8] for s in sections] == ["<section"] * 3
    parsed = ops.parsed_pages(_pages(spark), with_markup="sections").first()
    assert parsed.sections[0].section_html.endswith("</section>")
    assert [c.card_html for c in parsed.cards] == [None, None]


def _tree(e):
    """Nested tuples of an element; adjoining texts as one."""
    out = []
    for c in e.children:
        if isinstance(c, str) and out and isinstance(out[-1], str):
            out[-1] += c
        else:
            out.append(c if isinstance(c, str) else (c.tag, c.attrs, c.start, c.end, _tree(c)))
    return out


def test_plain_markup_gives_the_tree_of_the_tolerant_tokenizer():
    # Made-up pages: the first is plain, the others are damaged or unusual on purpose.
    odd = ["<p>a<br/>b", "<a href=x>1</a>", "<title><b>x</b></title>", "<script>a<!-- --></script>", "<p title=\"&lt\">x", "a < b", "<!-->a-->b", "<!-- a -- b -->c"]
    plain = [PAGE, "", "text &amp; more", '<ul><!-- <li class="old-card">a-b</li> --><li>1<br>2<li>3</ul>', "<P CLASS=\"a b\">x</p >y"]
    for source in [*plain, *odd]:
        builder = html_cards._TreeBuilder(source)
        builder.feed(source)
        assert _tree(html_cards.parse_html(source)) == _tree(builder.finish())
    assert all(html_cards._parse_plain(source) is not None for source in plain)
    assert all(html_cards._parse_plain(source) is None for source in odd)


def test_descendants_and_last_children_of_open_and_void_elements():
    # Made-up markup with elements that nothing closes.
    root = html_cards.parse_html("<div><p>a<img><b>c</b>d<ul><li>1<li><i>2</i><br></ul></div><hr>e")
    div, p, img, b, ul, one, two, i, br, hr = root.elements()
    assert div.elements() == [p, img, b, ul, one, two, i, br] and p.elements() == [img, b]
    assert two.elements() == [i, br] and one.elements() == img.elements() == hr.elements() == []
    assert [e.tag for e in root.elements() if e.is_last_child()] == ["b", "ul", "li", "br", "hr"]


def test_elements_of_text_only_are_one_step():
    assert html_cards._PLAIN.match("<b class=\"x\">1</B >2<i>").end() == 20
    # Made-up markup with stray end tags, references and contents that are no markup.
    for source in ["<p>a</p>b</p>c", "<b>1</b>2</b>3</b>4", "<i>&lt;</I>&gt;<br>x</br>y", "<title>a&amp;b</title>c", "<style>a&amp;b</style>c<p>d", "<p>e</p"]:
        builder = html_cards._TreeBuilder(source.removesuffix("</p"))
        builder.feed(builder.source)
        assert _tree(html_cards.parse_html(source)) == _tree(builder.finish())
