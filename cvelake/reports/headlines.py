"""Single-row KPI summaries for dashboards."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.cvss import SEVERITIES, is_in_family
from cvelake.functions.numbers import ratio
from cvelake.functions.sql import columns, literal, alias_expressions
from cvelake.reports.scope import Scope, mean_score_expr, scored_row_sum_expr

_SUMMARY_COLUMNS = (
    "total_cves",
    "total_vendors",
    "total_products",
    "cves_current_year",
    "cves_last_year",
    "total_critical_v3",
    "total_high_v3",
    "total_medium_v3",
    "total_low_v3",
    "avg_cvss_v3_score",
    "avg_cvss_v2_score",
    "total_remote_exploits",
    "cves_last_30_days",
    "top_vendor_by_cves",
    "top_vendor_cve_count",
    "latest_cve_update",
    "data_load_timestamp",
)


def executive_summary(scope: Scope) -> DataFrame:
    """Return overall counts, mean scores across all sources, and the vendor with the most CVE-product links.

    Each table is aggregated to one row. These rows are unioned by name and collapsed into a single row with `max`.
    """
    gold = scope.gold
    cve_stats_df = gold.cves.selectExpr(
        *alias_expressions(
            total_cves="count(*)",
            cves_current_year=f"count_if(cve_year = {scope.today.year})",
            cves_last_year=f"count_if(cve_year = {scope.today.year - 1})",
            total_remote_exploits="count_if(remotely_exploit)",
            cves_last_30_days=f"count_if(published_date >= date_sub({literal(scope.today)}, 30))",
            latest_cve_update="max(last_modified)",
            data_load_timestamp="max(created_at)",
        )
    )
    is_v3 = is_in_family("cvss_version", "v3")
    rating_stats_df = gold.facts.selectExpr(
        *(
            f"count_if({is_v3} AND cvss_severity = '{name}') AS total_{name.lower()}_v3"
            for name in SEVERITIES
        ),
        *alias_expressions(
            avg_cvss_v3_score=_family_mean_expr("v3"),
            avg_cvss_v2_score=_family_mean_expr("v2"),
        ),
    )
    products_df = scope.link_counts.join(gold.catalog, "product_id")
    grouped_by_vendor = products_df.groupBy(
        "vendor_id", *columns(top_vendor_by_cves="vendor_name")
    )
    vendor_counts_df = grouped_by_vendor.agg(
        *columns(top_vendor_cve_count="sum(links)")
    )
    summary_dfs = [
        cve_stats_df,
        rating_stats_df,
        vendor_counts_df.orderBy(
            F.desc("top_vendor_cve_count"), "top_vendor_by_cves"
        ).limit(1),
        gold.vendors.selectExpr("count(*) AS total_vendors"),
        gold.products.selectExpr("count(*) AS total_products"),
    ]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summary_dfs
    )
    return unioned_df.selectExpr(
        *(f"max({name}) AS {name}" for name in _SUMMARY_COLUMNS)
    )


def compute_risk_measures(scope: Scope) -> DataFrame:
    """Compute the total count, mean score, critical count and high-risk share over all scored rows."""
    totals_df = scope.mix.selectExpr(
        *alias_expressions(
            total_cves="coalesce(sum(scored_rows), 0)",
            avg_cvss_score=mean_score_expr(),
            critical_count="coalesce(sum(critical), 0)",
            high_risk_cves=f"coalesce(sum({scored_row_sum_expr('high_risk', known='scores')}), 0)",
        )
    )
    return totals_df.selectExpr(
        "*", "coalesce(try_divide(high_risk_cves, total_cves), 0) AS risk_share"
    )


def _family_mean_expr(family: str) -> str:
    score_expr = f"if({is_in_family('cvss_version', family)}, cvss_score, NULL)"
    return ratio(f"sum(bigint(10 * {score_expr}))", f"10 * count({score_expr})")
