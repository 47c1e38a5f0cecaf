"""Landing zone queries over feed archives, ID lists and stored pages."""

from pyspark.sql import DataFrame, SparkSession

from cvelake.jobs.id_lists import export_feed_ids, export_year_slice
from cvelake.operators.staging import new_scratch_dir, stage
from cvelake.plans import id_lists
from cvelake.queries.inputs import read
from cvelake.schemas import (
    BRONZE,
    DATA_FILES,
    ID_LIST,
    SCALAR_FIELDS,
    SILVER,
    SITE_PAGES,
)
from cvelake.sources import pages
from cvelake.sources.feeds import parse_feed_items, filter_zip_files

# The yearly feeds that a snapshot is expected to contain.
FEED_YEARS = range(2002, 2026)


def feed_archives_to_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the yearly feeds into a CSV ID list with one row per CVE, including its detail page URL."""
    return export_feed_ids(
        filter_zip_files(read(spark, data_dir, DATA_FILES)),
        new_scratch_dir(spark),
        FEED_YEARS,
    ).rows


def feed_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the received archives, failed archives and ID count for each feed year."""
    return id_lists.year_report(stage(_read_feed_items(spark, data_dir)), FEED_YEARS)


def feed_oldest_cves(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the earliest published CVEs in the feeds, to check their historical coverage."""
    return id_lists.oldest_ids(
        id_lists.id_list(_read_feed_items(spark, data_dir)), count
    )


def feed_unreadable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each unreadable feed archive with its failure reason so that it can be downloaded again."""
    return id_lists.unreadable_archives(_read_feed_items(spark, data_dir))


def id_list_year_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ID list entries with a CVE ID year from 2020 to 2024 as CSV."""
    return export_year_slice(
        read(spark, data_dir, ID_LIST), new_scratch_dir(spark)
    ).rows


def pending_cve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CVEs still to be fetched: those in the ID list but in neither bronze nor silver."""
    return id_lists.pending_ids(
        *(read(spark, data_dir, spec) for spec in (ID_LIST, BRONZE, SILVER))
    )


def search_result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the CVE ID and detail page URL of each result on the stored search pages."""
    return pages.extract_search_results(_read_parsed_pages(spark, data_dir, "search"))


def page_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the scalar record fields from each stored detail page."""
    return pages.extract_detail_records(
        _read_parsed_pages(spark, data_dir, "detail"), ["url", *SCALAR_FIELDS]
    )


def page_cvss_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the CVSS table rows from each stored detail page."""
    entries_df = pages.explode_list_entries(
        _read_parsed_pages(spark, data_dir, "detail"), "cvss_scores"
    )
    return entries_df.withColumnRenamed("version", "cvss_version")


def page_affected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the affected vendors and products from each stored detail page."""
    entries_df = pages.explode_list_entries(
        _read_parsed_pages(spark, data_dir, "detail"), "affected_products"
    )
    return entries_df.withColumnRenamed("id", "entry_id")


def page_masked_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the obfuscated email addresses on the stored detail pages and count where each occurs."""
    return pages.count_masked_addresses(_read_parsed_pages(spark, data_dir, "detail"))


def _read_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_items(
        filter_zip_files(read(spark, data_dir, DATA_FILES)), FEED_YEARS
    )


def _read_parsed_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return pages.parse_pages(read(spark, data_dir, SITE_PAGES), kind)
