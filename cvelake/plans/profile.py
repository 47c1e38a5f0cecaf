"""Data profiling of bronze and raw records before cleaning."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.json_text import parse_array_entries
from cvelake.functions.numbers import percent, ratio
from cvelake.functions.sql import columns, case_when, alias_expressions
from cvelake.operators.numbering import top_ranked
from cvelake.operators.projection import with_global_aggregate
from cvelake.operators.sizing import repartition_if_needed
from cvelake.plans.silver import apply_quality_checks

# Profiling uses lenient matching: an entry is counted under the first of these substrings found in its version.
VERSION_HINTS = {"v2": "CVSS 2.0", "v3": "CVSS 3", "v4": "CVSS 4.0"}


def with_version_counts(checked_df: DataFrame) -> DataFrame:
    """Add each row's count of score array entries per CVSS family."""
    family_expr = case_when(
        {
            name: f"contains(version, '{substring}')"
            for name, substring in VERSION_HINTS.items()
        }
    )
    families_expr = f"transform({parse_array_entries('cvss_scores', ['version'])}.version, version -> {family_expr})"
    count_exprs = {
        f"{name}_entries": f"array_size(filter(families, name -> name = '{name}'))"
        for name in VERSION_HINTS
    }
    return checked_df.selectExpr("*", f"{families_expr} AS families").selectExpr(
        "* EXCEPT (families)", *alias_expressions(**count_exprs)
    )


def coverage_metrics() -> dict[str, str]:
    """Return aggregates over `with_version_counts` that are simple enough to use as observed metrics during a write."""
    with_cvss_count = "count_if(scores_kind != 'empty')"
    with_products_count = "count_if(products_kind != 'empty')"
    return dict(
        total_rows="count(*)",
        valid_dates="count(published_at)",
        first_published="min(published_at)",
        last_published="max(published_at)",
        with_cvss=with_cvss_count,
        with_cvss_pct=percent(with_cvss_count, "count(*)"),
        with_products=with_products_count,
        with_products_pct=percent(with_products_count, "count(*)"),
        **{
            f"{name}_entries": f"coalesce(sum({name}_entries), 0)"
            for name in VERSION_HINTS
        },
    )


def null_counts(column_names: Iterable[str]) -> dict[str, str]:
    return {f"missing_{name}": f"count(*) - count({name})" for name in column_names}


def overview(bronze: DataFrame) -> DataFrame:
    """Summarise row count, date range and coverage in a single row."""
    metrics = coverage_metrics() | dict(distinct_categories="count(DISTINCT category)")
    return with_version_counts(
        apply_quality_checks(repartition_if_needed(bronze, "cve_id"))
    ).selectExpr(*alias_expressions(**metrics))


def missing_values(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that has nulls, computed in one pass."""
    counts_df = df.selectExpr(
        "count(*) AS total_rows", *alias_expressions(**null_counts(df.columns))
    )
    stack_args = ", ".join(f"'{name}', missing_{name}" for name in df.columns)
    unpivoted_df = counts_df.selectExpr(
        "total_rows",
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, missing_rows)",
    )
    return unpivoted_df.filter("missing_rows > 0").selectExpr(
        "column_name",
        "missing_rows",
        f"{percent('missing_rows', 'total_rows')} AS missing_pct",
    )


def column_sizes(df: DataFrame) -> DataFrame:
    """Return the total, average and maximum uncompressed size in bytes of each string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    stack_args = ", ".join(f"'{name}', octet_length({name})" for name in string_columns)
    lengths_df = df.selectExpr(
        f"stack({len(string_columns)}, {stack_args}) AS (column_name, bytes)"
    )
    return lengths_df.groupBy("column_name").agg(
        *columns(
            total_bytes="coalesce(sum(bytes), 0)",
            avg_bytes=ratio("sum(bytes)", "count(bytes)"),
            max_bytes="max(bytes)",
        )
    )


def top_categories(bronze: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent categories with their percentage of all rows, including unlabelled rows."""
    counts_df = (
        bronze.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(*columns(cve_count="count(*)"))
    )
    top_df = top_ranked(
        counts_df, [F.desc("cve_count"), "category"], limit, "category_rank"
    )
    return with_global_aggregate(top_df, "total", "count(*)", over=bronze).selectExpr(
        *top_df.columns, f"{percent('cve_count', 'total')} AS share_pct"
    )


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Return the ids that occur more than once. `distinct_records` distinguishes new scrapes from redeliveries."""
    id_stats_df = records.groupBy("cve_id").agg(
        *columns(
            row_count="count(*)",
            duplicate_rows="count(*) - 1",
            distinct_records="count(DISTINCT record_id)",
            first_scraped_at="min(scraped_at)",
            last_scraped_at="max(scraped_at)",
        )
    )
    return id_stats_df.filter("row_count > 1")
