"""Catalog operators: sections, course cards and course records from stored page fetches.

Only fetches with status 200 are parsed (a NULL status is not 200), and rows repeating a
``page_id`` are copies, counted once. Each page is parsed exactly once per job by
:func:`parsed_pages`; all results are Spark expressions over its ``sections`` and ``cards``
arrays. Copies are dropped after parsing, so the shuffle carries extracted fields rather than
whole pages, and the ``html`` column is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.html_cards import CARD_SELECTOR, FREE_PRICE, card_texts, effective_price, page_extract
from skein.operators.sequence import consecutive_pairs, number_in_order
from skein.session import cut_lineage, spread

TRENDING = "В тренде"
NEW_COURSES = "Новые курсы"
COURSE_FIELDS = ["title", "author", "rating", "learners", "workload", "has_certificate", "price"]
TEXT_FIELDS = ["title", "author", "rating", "learners", "workload", "discount", "regular"]

# The two lists read by position: (list name, first card position, number of cards).
# Positions 11 and 23 are never read.
DEFAULT_SLICES = (("trending", 0, 6), ("trending", 6, 5), ("new", 12, 6), ("new", 18, 5))


def ok(status: Column) -> Column:
    return F.coalesce(status == F.lit(200), F.lit(False))


def page_scan(pages: DataFrame) -> DataFrame:
    """One row per distinct page: fetch metadata and ``ok`` (status exactly 200)."""
    return (
        pages.select("page_id", "url", "fetched_at", "status_code")
        .dropDuplicates(["page_id"])
        .withColumn("ok", ok(F.col("status_code")))
    )


def parsable(pages: DataFrame) -> DataFrame:
    """Pages with status 200, copies included, dealt out for parsing."""
    # A plain equality (NULL status drops out) so the filter reaches the Parquet scan.
    return spread(pages.where(F.col("status_code") == F.lit(200)))


def parsed_pages(pages: DataFrame, with_markup: bool | str = False, **selectors: str) -> DataFrame:
    """Parsable pages with their ``sections`` and ``cards`` arrays, one row per page."""
    parsed = parsable(pages).select(
        "page_id", "url", "fetched_at", page_extract(F.col("html"), with_markup=with_markup, **selectors).alias("p")
    )
    return parsed.dropDuplicates(["page_id"]).select("page_id", "url", "fetched_at", "p.sections", "p.cards")


def page_sections(parsed: DataFrame) -> DataFrame:
    """One row per list section, in document order."""
    return parsed.select("page_id", F.inline("sections")).select("page_id", "section_pos", "section_title", "section_html")


def titled_sections(parsed: DataFrame, *titles: str) -> DataFrame:
    """Sections headed exactly by one of ``titles``, with their markup."""
    return page_sections(parsed).where(F.col("section_title").isin(*titles))


def trending_sections(parsed: DataFrame) -> DataFrame:
    """Sections of the trending list, with their markup."""
    return titled_sections(parsed, TRENDING)


def page_cards(parsed: DataFrame) -> DataFrame:
    """One row per card with the page's fetch metadata and every extracted field."""
    return parsed.select("page_id", "url", "fetched_at", F.inline("cards"))


def cards_per_page(pages: DataFrame) -> DataFrame:
    """Cards found on each parsable page, zero included.

    They are counted before copies of a page are dropped, so that only the counts are shuffled.
    """
    counted = parsable(pages).select("page_id", F.size(page_extract(F.col("html"))["cards"]).cast("int").alias("card_count"))
    return counted.dropDuplicates(["page_id"])


def chosen_card_fields(pages: DataFrame, fields: dict[str, str], card_selector: str = CARD_SELECTOR) -> DataFrame:
    """``page_id, card_pos`` and a text column for each of ``fields``, which maps names to CSS selectors.

    A field is the text of the first element in the card that its selector matches, with blank runs as one
    space: '' for an empty element, NULL if nothing matches.
    """
    found = parsable(pages).select("page_id", card_texts(F.col("html"), list(fields.values()), card_selector).alias("cards"))
    cards = found.dropDuplicates(["page_id"]).select("page_id", F.posexplode("cards").alias("card_pos", "texts"))
    return cards.select("page_id", "card_pos", *[F.col("texts")[k].alias(name) for k, name in enumerate(fields)])


def card_titles(cards: DataFrame) -> DataFrame:
    """Titles of ``li`` cards that have a title link, trimmed at both ends only."""
    return cards.where(F.col("is_li") & F.col("title_trimmed").isNotNull())


def all_card_titles(cards: DataFrame) -> DataFrame:
    return card_titles(cards).select("page_id", "card_pos", F.col("title_trimmed").alias("title"))


def trending_titles(cards: DataFrame, title: str = TRENDING) -> DataFrame:
    return (
        card_titles(cards)
        .where(F.col("section_title") == F.lit(title))
        .select("page_id", "section_pos", "card_pos", F.col("title_trimmed").alias("title"))
    )


def featured_titles(cards: DataFrame, *titles: str) -> DataFrame:
    """Titles of list-item cards in sections headed by one of ``titles``; both featured lists by default."""
    return (
        card_titles(cards)
        .where(F.col("section_title").isin(*(titles or (TRENDING, NEW_COURSES))))
        .select("page_id", "card_pos", "section_pos", "section_title", F.col("title_trimmed").alias("title"))
    )


def with_price(cards: DataFrame) -> DataFrame:
    return cards.withColumn("price", effective_price(F.col("discount"), F.col("regular")))


def course_records(cards: DataFrame) -> DataFrame:
    """The seven course fields of every card."""
    return with_price(cards).select("page_id", "card_pos", *COURSE_FIELDS)


def card_missing_fields(cards: DataFrame) -> DataFrame:
    """One row per card and text selector that matched nothing."""
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in TEXT_FIELDS]))
    return cards.select("page_id", "card_pos", F.explode(missing).alias("field"))


def course_lists(cards: DataFrame, slices=DEFAULT_SLICES) -> DataFrame:
    """Cards taken by position into named lists, numbered within each list.

    The slices are a literal array joined to each card by a range test, so the page is parsed
    once for all lists and no join or union is needed.
    """
    offsets: dict[str, int] = {}
    spec = []
    for name, start, length in slices:
        spec.append(F.struct(F.lit(name).alias("name"), F.lit(start).alias("start"), F.lit(length).alias("length"), F.lit(offsets.get(name, 0)).alias("offset")))
        offsets[name] = offsets.get(name, 0) + length
    s = F.explode(F.array(*spec)).alias("s")
    pos = F.col("card_pos")
    return (
        with_price(cards)
        .select("*", s)
        .where((pos >= F.col("s.start")) & (pos < F.col("s.start") + F.col("s.length")))
        .select(
            "page_id",
            F.col("s.name").alias("list_name"),
            (F.col("s.offset") + pos - F.col("s.start")).cast("int").alias("list_pos"),
            "card_pos",
            *COURSE_FIELDS,
            "discount",
        )
    )


def _or_none(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


RULE = "=" * 30


def course_report(lists: DataFrame) -> DataFrame:
    """Each list record rendered as the labelled nine-line text block."""
    report = F.concat_ws(
        "\n",
        F.lit(RULE),
        F.concat(F.lit("Название: "), _or_none(F.col("title"))),
        F.concat(F.lit("Автор: "), _or_none(F.col("author"))),
        F.concat(F.lit("Рейтинг: "), _or_none(F.col("rating"))),
        F.concat(F.lit("Количество студентов: "), _or_none(F.col("learners"))),
        F.concat(F.lit("Время прохождения: "), _or_none(F.col("workload"))),
        F.when(F.col("has_certificate"), F.lit("Есть сертификат")).otherwise(F.lit("Нет сертификата")),
        F.concat(F.lit("Цена: "), _or_none(F.col("price"))),
        F.lit(RULE),
    )
    return lists.select("page_id", "list_name", "list_pos", report.alias("report"))


def section_title_counts(parsed: DataFrame) -> DataFrame:
    """Sections, pages and cards per section heading (NULL heading a group of its own).

    Each section's cards are counted inside its page row with a higher-order filter, so no join
    between sections and cards is needed.
    """
    per_section = parsed.select(
        "page_id",
        F.explode(
            F.transform(
                "sections",
                lambda s: F.struct(
                    s["section_title"].alias("title"),
                    F.size(F.filter("cards", lambda c: c["section_pos"] == s["section_pos"])).alias("n"),
                ),
            )
        ).alias("s"),
    )
    return per_section.groupBy(F.col("s.title").alias("section_title")).agg(
        F.count(F.lit(1)).alias("sections"),
        F.count_distinct("page_id").alias("pages"),
        F.sum("s.n").cast("bigint").alias("cards"),
    )


def course_table(cards: DataFrame) -> DataFrame:
    """The course table: one row per card with fetch metadata, section and course id."""
    return with_price(cards).select(
        "page_id", "url", "fetched_at", "card_pos", "section_pos", "section_title", "course_id", *COURSE_FIELDS
    )


def course_field_completeness(courses: DataFrame) -> DataFrame:
    """Per fetch day, the share of cards missing each text field."""
    fields = ["title", "author", "rating", "learners", "workload"]
    return (
        courses.groupBy(F.to_date("fetched_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("cards"),
            *[F.count(F.when(F.col(f).isNull(), F.lit(1))).alias(f"n_{f}") for f in fields],
        )
        .select("date", "cards", *[(F.col(f"n_{f}") / F.col("cards")).alias(f"missing_{f}") for f in fields])
        .orderBy("date")
    )


def course_price_summary(lists: DataFrame) -> DataFrame:
    """Free, discounted and paid records per list."""
    free = F.col("price") == F.lit(FREE_PRICE)
    discounted = F.coalesce(F.col("discount") != F.lit(""), F.lit(False))
    return (
        lists.groupBy("list_name")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count(F.when(free, F.lit(1))).alias("free"),
            F.count(F.when(discounted, F.lit(1))).alias("discounted"),
        )
        .withColumn("paid", F.col("cards") - F.col("free") - F.col("discounted"))
    )


def course_author_counts(courses: DataFrame) -> DataFrame:
    """Distinct courses and card records per first-listed author."""
    return (
        courses.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.count_distinct("course_id").alias("courses"), F.count(F.lit(1)).alias("cards"))
    )


def _latest_key() -> Column:
    # Latest observation: greatest fetch time, then greater page id, then smaller card position.
    return F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("card_pos")).alias("neg_pos"))


def trending_course_frequency(courses: DataFrame, k: int = 50, title: str = TRENDING) -> DataFrame:
    """The ``k`` courses seen most often in sections headed ``title``."""
    counts = (
        courses.where((F.col("section_title") == F.lit(title)) & F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(
            F.count(F.lit(1)).alias("appearances"),
            F.count_distinct("page_id").alias("pages"),
            F.max_by("title", _latest_key()).alias("latest_title"),
        )
    )
    order = [F.col("appearances").desc(), F.col("course_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "course_id", "appearances", "pages", "latest_title"
    )


def course_state(courses: DataFrame) -> DataFrame:
    """Per course: latest observed fields, first and last fetch, and observation count.

    Every column is a mergeable aggregate, so states of separate batches combine with
    :func:`merge_course_states` into the state of their union.
    """
    return (
        courses.where(F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(
            F.max_by(F.struct(*COURSE_FIELDS), _latest_key()).alias("latest"),
            F.max(_latest_key()).alias("latest_key"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count(F.lit(1)).alias("times_seen"),
        )
    )


def merge_course_states(states: DataFrame) -> DataFrame:
    """Combine course states (rows from several batches) into one state per course."""
    return states.groupBy("course_id").agg(
        F.max_by("latest", "latest_key").alias("latest"),
        F.max("latest_key").alias("latest_key"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("times_seen").cast("bigint").alias("times_seen"),
    )


def current_courses(state: DataFrame) -> DataFrame:
    return state.select("course_id", "latest.*", "first_seen", "last_seen", "times_seen")


def _observations(courses: DataFrame) -> DataFrame:
    obs = courses.where(F.col("course_id").isNotNull()).select(
        "course_id", "fetched_at", "page_id", "card_pos", *COURSE_FIELDS
    )
    numbered = number_in_order(
        obs,
        ["course_id"],
        [F.col("fetched_at"), F.col("page_id"), F.col("card_pos")],
        F.date_trunc("hour", F.col("fetched_at")),
    )
    # Several branches read the numbering; materialise it once.
    return cut_lineage(numbered)


def _as_text(c: Column, field: str) -> Column:
    if field == "has_certificate":
        return F.when(c.isNotNull(), F.when(c, F.lit("true")).otherwise(F.lit("false")))
    return c


def course_snapshot_changes(courses: DataFrame) -> DataFrame:
    """Field changes between consecutive observations of each course."""
    pairs = consecutive_pairs(_observations(courses), ["course_id"])
    changes = F.array_compact(
        F.array(
            *[
                F.when(
                    ~F.col(f).eqNullSafe(F.col(f"prev.{f}")),
                    F.struct(
                        F.lit(f).alias("field"),
                        _as_text(F.col(f"prev.{f}"), f).alias("old_value"),
                        _as_text(F.col(f), f).alias("new_value"),
                    ),
                )
                for f in COURSE_FIELDS
            ]
        )
    )
    return pairs.select(
        "course_id", F.col("fetched_at").alias("changed_at"), "page_id", F.explode(changes).alias("c")
    ).select("course_id", "c.field", "c.old_value", "c.new_value", "changed_at", "page_id")


def course_history(courses: DataFrame) -> DataFrame:
    """Versions of each course: maximal runs of observations with equal fields.

    A version starts where the fields differ from the previous observation and ends at the next start. The end
    of a course's observations is marked by a row of its own, so that every version lies between two marks.
    """
    numbered = _observations(courses).select("course_id", "seq", "fetched_at", *COURSE_FIELDS)
    same = F.lit(True)
    for f in COURSE_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"prev.{f}"))
    changed = consecutive_pairs(numbered, ["course_id"]).where(~same).drop("prev")
    ends = numbered.groupBy("course_id").agg((F.max("seq") + 1).alias("seq"))
    marks = numbered.where(F.col("seq") == 0).unionByName(changed).unionByName(ends, allowMissingColumns=True)
    # Materialised: the numbering reads the marks twice.
    ordered = number_in_order(
        cut_lineage(marks), ["course_id"], [F.col("seq")], F.floor(F.col("seq") / F.lit(4096)), name="version"
    )
    return consecutive_pairs(ordered, ["course_id"], "version").select(
        "course_id",
        F.col("version").cast("int").alias("version"),
        *[F.col(f"prev.{f}").alias(f) for f in COURSE_FIELDS],
        F.col("prev.fetched_at").alias("valid_from"),
        F.col("fetched_at").alias("valid_to"),
        (F.col("seq") - F.col("prev.seq")).alias("observations"),
    )


def list_changes(parsed: DataFrame, title: str = TRENDING) -> DataFrame:
    """Courses that entered or left the list headed ``title`` between consecutive fetches of a URL.

    Returns ``page_id, course_id, url, fetched_at, change`` with the later page's id and time. Fetches without
    such a section are passed over; an empty section is an empty list.

    Each fetch adds its courses and takes those of the fetch before away. What cancels out stayed on the list,
    so changes follow from one sum per URL, place in its order and course, however often a URL is fetched.
    """
    listed = F.expr("filter(sections, s -> s.section_title = title)")
    courses = F.expr("array_compact(array_distinct(transform(filter(cards, c -> c.section_title = title), c -> c.course_id)))")
    fetches = (
        parsed.withColumn("title", F.lit(title))
        .where(F.size(listed) > 0)
        .select("page_id", "url", "fetched_at", courses.alias("courses"))
    )
    order = [F.col("fetched_at"), F.col("page_id")]
    # Materialised: the order feeds three branches, and pages are parsed once.
    ordered = cut_lineage(number_in_order(cut_lineage(fetches), ["url"], order, F.to_date("fetched_at")))
    now = ordered.select("url", "seq", F.explode("courses").alias("course_id"), F.lit(1).alias("sign"))
    before = now.select("url", F.col("seq") + 1, "course_id", F.lit(-1)).toDF(*now.columns)
    changed = now.unionByName(before).groupBy("url", "seq", "course_id").agg(F.sum("sign").alias("sign")).where("sign <> 0")
    later = ordered.where("seq > 0").select("url", "seq", "page_id", "fetched_at")
    change = F.when(F.col("sign") > 0, F.lit("entered")).otherwise(F.lit("left"))
    return changed.join(later, ["url", "seq"]).select("page_id", "course_id", "url", "fetched_at", change.alias("change"))


def course_price_changes(courses: DataFrame) -> DataFrame:
    """Each change of a course's effective price between consecutive observations, with both prices."""
    pairs = consecutive_pairs(_observations(courses), ["course_id"]).where(F.col("price") != F.col("prev.price"))
    return pairs.select(
        "page_id",
        "card_pos",
        "course_id",
        F.col("prev.price").alias("old_price"),
        F.col("price").alias("new_price"),
        F.col("fetched_at").alias("changed_at"),
    )


def learner_count(text: Column) -> Column:
    """Number of learners from texts such as '950' or '12.3K'; NULL for anything else."""
    thousands = F.regexp_extract(text, r"^([0-9]+(\.[0-9]{1,3})?)K$", 1)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint")).otherwise(
        (thousands.try_cast("decimal(20,3)") * 1000).try_cast("bigint")
    )


def course_learner_growth(courses: DataFrame) -> DataFrame:
    """Learners of each course at its first and last observation, and how many it gained."""
    counted = courses.withColumn("n", learner_count(F.col("learners"))).where("course_id IS NOT NULL AND n IS NOT NULL")
    seen = F.struct("fetched_at", "page_id", "card_pos", "n")
    ends = counted.groupBy("course_id").agg(F.min(seen).alias("first"), F.max(seen).alias("last"))
    return ends.select(
        "course_id",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"),
        F.col("first.n").alias("first_learners"),
        F.col("last.n").alias("last_learners"),
        (F.col("last.n") - F.col("first.n")).alias("growth"),
    )


def breakthroughs(courses: DataFrame, lower: str = NEW_COURSES, upper: str = TRENDING) -> DataFrame:
    """Courses seen in the section headed ``lower`` before they were ever seen in the one headed ``upper``.

    Returns ``course_id, title, first_new, first_trending, days_between``: the latest title, the first time in
    each section, and the full days between. One aggregation with partial results; no course is sorted.
    """
    first = lambda section: F.min(F.when(F.col("section_title") == section, F.col("fetched_at")))
    latest = F.struct("fetched_at", "page_id", (-F.col("card_pos")).alias("back"), "title")
    seen = courses.where("course_id IS NOT NULL").groupBy("course_id").agg(
        F.max(latest)["title"].alias("title"), first(lower).alias("first_new"), first(upper).alias("first_trending")
    )
    days = F.timestamp_diff("DAY", F.col("first_new"), F.col("first_trending")).cast("int")
    return seen.where("first_new < first_trending").withColumn("days_between", days)


def page_status_summary(pages: DataFrame) -> DataFrame:
    """Fetches and empty bodies per fetch day and status (NULL status a group of its own)."""
    distinct_pages = pages.select(
        "page_id", "fetched_at", "status_code", (F.col("html").isNull() | (F.col("html") == "")).alias("empty")
    ).dropDuplicates(["page_id"])
    return distinct_pages.groupBy(F.to_date("fetched_at").alias("date"), "status_code").agg(
        F.count(F.lit(1)).alias("fetches"), F.count(F.when(F.col("empty"), F.lit(1))).alias("empty_bodies")
    )


def skipped_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages not parsed, counted by status code."""
    return (
        page_scan(pages).where(~F.col("ok")).groupBy("status_code").agg(F.count(F.lit(1)).alias("pages"))
    )
