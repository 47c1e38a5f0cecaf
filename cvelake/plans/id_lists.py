"""Build the list of CVEs to fetch from the feeds, filter it by year and exclude ids already in the layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.defaults import DETAIL_PATH, SITE_URL, SLICE_YEARS
from cvelake.functions.dates import nullify_site_format
from cvelake.functions.sql import columns, literal, alias_expressions
from cvelake.operators.keys import first_per_key
from cvelake.operators.numbering import top_ranked
from cvelake.operators.projection import with_timestamps
from cvelake.operators.sizing import is_broadcastable
from cvelake.operators.skew import KeySkew
from cvelake.schemas import require_columns

_ID_YEAR_PATTERN = literal(r"^CVE-(\d{4})-")


def deduplicate_feed_items(items: DataFrame) -> DataFrame:
    """Keep the first feed item per id, ordered by file name and then position."""
    return first_per_key(
        items.filter("cve_id IS NOT NULL").drop("error"),
        ["cve_id"],
        ["file_name", "position"],
    )


def id_list(items: DataFrame, site_url: str = SITE_URL) -> DataFrame:
    """Return one row per id in the feeds, with the URL of its detail page."""
    url_expr = f"{literal(site_url + DETAIL_PATH)} || cve_id AS url"
    return deduplicate_feed_items(items).selectExpr(
        "cve_id", "published", "last_modified", "source_identifier", url_expr
    )


def unreadable_archives(items: DataFrame) -> DataFrame:
    return items.filter("error IS NOT NULL").select("file_name", "feed_year", "error")


def year_report(items: DataFrame, years: range) -> DataFrame:
    """Count archives, failures and ids per feed year, including years with no archives. Scans `items` twice."""
    counts_df = items.groupBy("feed_year").agg(
        *columns(
            files="count_if(position = 1)",
            failed_files="count(error)",
            id_rows="count(cve_id)",
        )
    )
    first_years_df = (
        items.filter("cve_id IS NOT NULL")
        .groupBy("cve_id")
        .agg(*columns(feed_year="min(feed_year)"))
    )
    first_seen_df = first_years_df.groupBy("feed_year").agg(
        *columns(first_seen_ids="count(*)")
    )
    years_df = items.sparkSession.range(
        years[0], years[-1] + 1, numPartitions=1
    ).selectExpr("int(id) AS feed_year")
    report_df = (
        years_df.join(counts_df, "feed_year", "left")
        .join(first_seen_df, "feed_year", "left")
        .fillna(0)
    )
    return report_df.selectExpr(
        "feed_year",
        "files",
        "files = 0 AS missing",
        "failed_files",
        "id_rows",
        "first_seen_ids",
    )


def oldest_ids(ids: DataFrame, limit: int) -> DataFrame:
    """Return the earliest published ids. Ids without an ISO date sort last."""
    parsed_df = with_timestamps(ids, published=nullify_site_format("published")).select(
        "cve_id", "published", "source_identifier"
    )
    return top_ranked(
        parsed_df, [F.asc_nulls_last("published"), "cve_id"], limit, "age_rank"
    )


def filter_by_id_year(ids: DataFrame, years: range = SLICE_YEARS) -> DataFrame:
    """Keep the rows whose CVE id has a year in `years`. This may differ from the publication year."""
    require_columns(ids, "the id list", "cve_id")
    with_year_df = ids.withColumn(
        "cve_year",
        F.expr(f"int(nullif(regexp_extract(cve_id, {_ID_YEAR_PATTERN}, 1), ''))"),
    )
    return with_year_df.filter(f"cve_year BETWEEN {years[0]} AND {years[-1]}")


def extract_ids(ids: DataFrame) -> DataFrame:
    """Select `cve_id` and `url`, falling back to the last URL path segment when the id is null."""
    id_from_url = "substring_index(trim(TRAILING '/' FROM url), '/', -1)"
    return ids.selectExpr(
        *alias_expressions(cve_id=f"coalesce(cve_id, {id_from_url})"), "url"
    ).filter("cve_id IS NOT NULL")


def pending_ids(ids: DataFrame, *layers: DataFrame) -> DataFrame:
    """Return the rows whose id is not in any of `layers`, preserving duplicates.

    Duplicate rows have no column to salt on, so rows with a hot id skip the shuffle and use a broadcast
    anti-join against the hot ids that already exist. There are at most two hot ids per partition.
    """
    requested_df = extract_ids(ids)
    existing_df = reduce(DataFrame.union, (layer.select("cve_id") for layer in layers))
    hot_keys = (
        {}
        if is_broadcastable(existing_df)
        else KeySkew(requested_df, "cve_id", "url").hot
    )
    if not hot_keys:
        return requested_df.join(existing_df, "cve_id", "left_anti")
    is_hot = F.col("cve_id").isin(list(hot_keys))
    pending_hot_df = requested_df.filter(is_hot).join(
        F.broadcast(existing_df.filter(is_hot).distinct()), "cve_id", "left_anti"
    )
    return (
        requested_df.filter(~is_hot)
        .join(existing_df, "cve_id", "left_anti")
        .union(pending_hot_df)
    )
