"""Catalog jobs: each takes ``(spark, tables_dir)`` and reads ``catalog_pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein import session as sess
from skein.operators import catalog as ops
from skein.sources.pages import load_catalog_pages


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess.prepare(spark)
    return load_catalog_pages(spark, tables_dir)


def _cards(spark: SparkSession, tables_dir: str, with_markup: bool | str = False) -> DataFrame:
    return ops.page_cards(ops.parsed_pages(_pages(spark, tables_dir), with_markup=with_markup))


def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fetches with ``ok`` flag; html is not read."""
    return ops.page_scan(_pages(spark, tables_dir))


PAGE_SCAN_SQL = """
SELECT DISTINCT page_id, url, fetched_at, status_code, coalesce(status_code = 200, false) AS ok FROM catalog_pages
"""


def page_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches and empty bodies per day and status."""
    return ops.page_status_summary(_pages(spark, tables_dir))


PAGE_STATUS_SUMMARY_SQL = """
SELECT CAST(fetched_at AS DATE) AS date, status_code, count(*) AS fetches,
       count(*) FILTER (WHERE html IS NULL OR html = '') AS empty_bodies
FROM (SELECT DISTINCT page_id, fetched_at, status_code, html FROM catalog_pages) GROUP BY 1, 2
"""


def page_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List sections of every parsable page, with headings."""
    parsed = ops.parsed_pages(_pages(spark, tables_dir))
    return ops.page_sections(parsed).select("page_id", "section_pos", "section_title")


def trending_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections headed 'В тренде', with their markup."""
    return ops.trending_sections(ops.parsed_pages(_pages(spark, tables_dir), with_markup="sections"))


def page_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card with its enclosing section and markup."""
    return _cards(spark, tables_dir, with_markup="cards").select("page_id", "card_pos", "section_pos", "card_html")


def cards_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card count of every parsable page."""
    return ops.cards_per_page(_pages(spark, tables_dir))


def all_card_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of all list-item cards."""
    return ops.all_card_titles(_cards(spark, tables_dir))


def trending_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of list-item cards in 'В тренде' sections."""
    return ops.trending_titles(_cards(spark, tables_dir))


def course_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven course fields of every card."""
    return ops.course_records(_cards(spark, tables_dir))


def card_missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card text selector that matched nothing."""
    return ops.card_missing_fields(_cards(spark, tables_dir))


def catalog_course_lists(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The positional job: trending and new lists of every page, with report and skipped pages.

    Writes the list records, their text report and the skipped-page counts; returns the records.
    """
    out = output_dir or sess.job_dir(spark, "catalog_course_lists", tables_dir)
    pages = _pages(spark, tables_dir)
    ops.skipped_pages(pages).write.mode("overwrite").parquet(f"{out}/skipped_pages")
    ops.course_lists(ops.page_cards(ops.parsed_pages(pages))).write.mode("overwrite").parquet(f"{out}/lists")
    lists = spark.read.parquet(f"{out}/lists")
    ops.course_report(lists).select("report").write.mode("overwrite").text(f"{out}/report")
    return lists.drop("discount")


def course_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Text report of every list record; also written as a UTF-8 text dataset."""
    out = output_dir or sess.job_dir(spark, "course_report", tables_dir)
    lists = ops.course_lists(_cards(spark, tables_dir))
    ops.course_report(lists).write.mode("overwrite").parquet(f"{out}/reports")
    reports = spark.read.parquet(f"{out}/reports")
    reports.select("report").write.mode("overwrite").text(f"{out}/text")
    return reports


def course_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free, discounted and paid list records per list."""
    return ops.course_price_summary(ops.course_lists(_cards(spark, tables_dir)))


def section_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections, pages and cards per section heading."""
    return ops.section_title_counts(ops.parsed_pages(_pages(spark, tables_dir)))


def _course_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.course_table(_cards(spark, tables_dir))


def catalog_page_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Course table of all parsable pages, partitioned by fetch date, with quality reports.

    Pages are parsed once: the card rows are written first, and the course table and the
    missing-field report are both read from them.
    """
    out = output_dir or sess.job_dir(spark, "catalog_page_ingest", tables_dir)
    pages = _pages(spark, tables_dir)
    ops.skipped_pages(pages).write.mode("overwrite").parquet(f"{out}/skipped_pages")
    ops.page_cards(ops.parsed_pages(pages)).write.mode("overwrite").parquet(f"{out}/cards")
    cards = spark.read.parquet(f"{out}/cards")
    ops.card_missing_fields(cards).write.mode("overwrite").parquet(f"{out}/missing_fields")
    (
        ops.course_table(cards)
        .withColumn("fetch_date", F.to_date("fetched_at"))
        .write.mode("overwrite")
        .partitionBy("fetch_date")
        .parquet(f"{out}/courses")
    )
    return spark.read.parquet(f"{out}/courses").drop("fetch_date")


def course_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cards missing each field, per fetch day."""
    return ops.course_field_completeness(_course_table(spark, tables_dir))


def course_author_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct courses per first-listed author."""
    return ops.course_author_counts(_course_table(spark, tables_dir))


def trending_course_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 courses seen most in 'В тренде' sections."""
    return ops.trending_course_frequency(_course_table(spark, tables_dir))


def course_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field changes between consecutive observations of each course.

    The course table feeds several branches of the plan, so it is materialised once first.
    """
    return ops.course_snapshot_changes(sess.cut_lineage(_course_table(spark, tables_dir)))


def course_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing history: one row per version of each course (table materialised once)."""
    return ops.course_history(sess.cut_lineage(_course_table(spark, tables_dir)))


def trending_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses that entered or left the trending list between consecutive fetches of each catalog URL."""
    return ops.list_changes(ops.parsed_pages(_pages(spark, tables_dir)))


def course_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a course's effective price, with old and new price and time."""
    return ops.course_price_changes(sess.cut_lineage(_course_table(spark, tables_dir)))


def course_learner_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners that each course gained between its first and last observation."""
    return ops.course_learner_growth(_course_table(spark, tables_dir))


def new_course_breakthroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses that rose from the new list to the trending list, and how long each took."""
    return ops.breakthroughs(_course_table(spark, tables_dir))


def featured_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course titles in the trending and the new list of every parsable page."""
    return ops.featured_titles(_cards(spark, tables_dir))


# Texts of a card beyond the seven course fields.
MORE_CARD_FIELDS = {
    "description": "p",
    "regular_price": ".display-price__price_regular",
    "discount_price": ".display-price__price_discount",
}


def card_chosen_fields(
    spark: SparkSession, tables_dir: str, fields: dict[str, str] = MORE_CARD_FIELDS
) -> DataFrame:
    """Text fields of the caller's choice from every course card: names with CSS selectors."""
    return ops.chosen_card_fields(_pages(spark, tables_dir), fields)
