"""Reports over the gold layer. See `reports.scope` for the definitions of scored rows and best scores."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cvelake.defaults import PRIMARY_SOURCE
from cvelake.functions.sql import literal, alias_expressions
from cvelake.functions.text import normalize_name
from cvelake.jobs.gold import load_gold
from cvelake.jobs.publish import get_default_catalog, publish_catalog, publish_views
from cvelake.jobs.view_refresh import refresh_views
from cvelake.operators.staging import new_scratch_dir
from cvelake.queries.inputs import (
    SNAPSHOT_DAY,
    SNAPSHOT_TIME,
    gold_of,
    load_scope,
    working_copy,
)
from cvelake.reports import breakdowns, cves, headlines, trends, vendors
from cvelake.reports.mergeable import INCREMENTAL_VIEWS
from cvelake.schemas import GOLD_TABLES, SILVER
from cvelake.sources.catalog import Catalog

# The KPI columns reported for the refreshed views, and the expressions that compute them in each view.
_KPI_COLUMNS = "group_key cve_count critical_count high_count avg_cvss_score product_count last_cve_date".split()
_KPI_EXPRS_BY_VIEW = {
    "bi_cves_by_year": (
        "string(cve_year)",
        "total_cves",
        "critical_severity_v3",
        "high_severity_v3",
        "avg_cvss_v3_score",
        "bigint(NULL)",
        "last_cve_date",
    ),
    "bi_monthly_trends": (
        "left(string(month_start), 7)",
        "total_cves",
        "critical_count",
        "high_count",
        "avg_cvss_score",
        "affected_products_count",
        "NULL",
    ),
    "bi_vendor_risk": (
        f"if(was_given, string(vendor_id), 'new:' || {normalize_name('vendor_name')})",
        "actual_cve_count",
        "critical_cves",
        "high_cves",
        "avg_cvss_score",
        "affected_products",
        "last_cve_date",
    ),
}


def publish_bi_views(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DAY,
    primary_source: str = PRIMARY_SOURCE,
) -> DataFrame:
    """Materialize all sixteen `bi_` views as tables for dashboards and return their sizes."""
    return publish_views(
        working_copy(spark, data_dir), gold_of(spark, data_dir), today, primary_source
    ).rows


def publish_gold_catalog(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    today: date = SNAPSHOT_DAY,
    primary_source: str = PRIMARY_SOURCE,
) -> DataFrame:
    """Publish gold's eight tables and sixteen views to a catalog for external tools and return their sizes."""
    catalog = Catalog(spark, location or new_scratch_dir(spark))
    return publish_catalog(
        catalog, gold_of(spark, data_dir), today, primary_source
    ).rows.drop("column_count")


def refresh_views_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the yearly, monthly and vendor views, revise gold from silver, refresh them and return their KPIs."""
    warehouse = working_copy(spark, data_dir, SILVER, *GOLD_TABLES)
    catalog = get_default_catalog(warehouse)
    refresh_views(warehouse, catalog)
    previous_views = {
        view_name: catalog.read(view_name) for view_name in INCREMENTAL_VIEWS
    }
    load_gold(warehouse, "revise", run_time=SNAPSHOT_TIME)
    refresh_views(warehouse, catalog)

    def select_kpis(view_name: str) -> DataFrame:
        join_key = INCREMENTAL_VIEWS[view_name].key
        kpi_exprs = dict(zip(_KPI_COLUMNS, _KPI_EXPRS_BY_VIEW[view_name]))
        joined_df = catalog.read(view_name).join(
            previous_views[view_name].selectExpr(
                join_key, f"{kpi_exprs['cve_count']} AS earlier"
            ),
            join_key,
            "left",
        )
        if join_key == "vendor_id":
            joined_df = joined_df.join(
                gold_of(spark, data_dir).vendors.selectExpr(
                    join_key, "true AS was_given"
                ),
                join_key,
                "left",
            )
        leading_exprs = dict(
            view_name=literal(view_name),
            group_key=kpi_exprs.pop("group_key"),
            cve_count_before="nvl(earlier, 0)",
        )
        return joined_df.selectExpr(*alias_expressions(**leading_exprs, **kpi_exprs))

    return reduce(DataFrame.union, map(select_kpis, INCREMENTAL_VIEWS))


def bi_cve_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each CVE's v2, v3 and v4 ratings side by side, with the best score among them."""
    return cves.complete(load_scope(spark, data_dir))


def bi_cve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per CVE and affected product, with the vendor, product and vendor totals, and best score."""
    return cves.with_products(load_scope(spark, data_dir))


def bi_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CVE's scores across CVSS families."""
    return cves.version_comparison(load_scope(spark, data_dir))


def bi_cve_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CVE's age and a priority based on age and severity."""
    return cves.age(load_scope(spark, data_dir))


def bi_cve_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each CVE with its calendar attributes, score, breadth of impact and main metrics."""
    return cves.timeline(load_scope(spark, data_dir))


def urgent_and_overdue_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List critical CVEs from the last 30 days and severe CVEs more than two years old."""
    return cves.find_urgent_and_overdue(load_scope(spark, data_dir))


def top_critical_cves(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Rank the highest-scoring critical CVSS 3.1 ratings."""
    return cves.get_top_critical_ratings(gold_of(spark, data_dir), count)


def bi_cves_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate severity and scores by weakness category."""
    return breakdowns.by_category(load_scope(spark, data_dir))


def bi_attack_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CVEs by the access an attacker requires."""
    return breakdowns.attack_vectors(load_scope(spark, data_dir))


def bi_cia_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CVEs by their impact on confidentiality, integrity and availability."""
    return breakdowns.cia_impact(load_scope(spark, data_dir))


def bi_exploitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CVEs by exploitability."""
    return breakdowns.exploitability(load_scope(spark, data_dir))


def severity_shift_v2_to_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how severity levels change from CVSS 2 to CVSS 3."""
    return breakdowns.compute_severity_shift(load_scope(spark, data_dir))


def bi_cves_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CVEs by publication year, with metrics for each CVSS family."""
    return trends.by_year(load_scope(spark, data_dir))


def bi_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly volume, severity and affected vendors and products since 2010."""
    return trends.monthly(load_scope(spark, data_dir))


def bi_weekly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a risk level to each week of the last two years."""
    return trends.weekly_heatmap(load_scope(spark, data_dir))


def calendar_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard calendar table with daily and month-to-date counts."""
    return trends.build_calendar(load_scope(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in the CVE count."""
    return trends.compute_yoy_growth(gold_of(spark, data_dir))


def monthly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average and change of the monthly CVE count."""
    return trends.compute_moving_average(load_scope(spark, data_dir))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of CVEs, vendors and products per month, per year and overall."""
    return trends.estimate_distinct_counts(gold_of(spark, data_dir))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and 95th percentile of scores per year and CVSS version."""
    return trends.compute_score_percentiles(gold_of(spark, data_dir))


def bi_vendor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vendor's risk by the severity of the CVEs in its products."""
    return vendors.risk(load_scope(spark, data_dir))


def top_vendors_by_risk(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Rank the highest-risk vendors and compare them with the mean across all vendors."""
    return vendors.get_riskiest_vendors(load_scope(spark, data_dir), count)


def bi_product_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CVEs of each product."""
    return vendors.product_vulnerability(load_scope(spark, data_dir))


def bi_vendor_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product a threat status and a remediation priority."""
    return vendors.product_matrix(load_scope(spark, data_dir))


def top_products_by_cves(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Rank the products with the most CVEs."""
    return vendors.get_most_affected_products(gold_of(spark, data_dir), count)


def patch_priority_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products to patch first: those with severe, easily exploitable CVEs."""
    return vendors.compute_patch_priorities(load_scope(spark, data_dir))


def vendor_cve_search(
    spark: SparkSession, data_dir: str, name_part: str = "brindlewex"
) -> DataFrame:
    """List the CVSS 3.1 ratings for the products of vendors whose name matches `name_part`."""
    return vendors.find_ratings_by_vendor_name(gold_of(spark, data_dir), name_part)


def vendor_shared_cve_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendors connected by shared CVEs, which may indicate shared software components."""
    return vendors.find_connected_vendor_groups(gold_of(spark, data_dir))


def bi_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse-wide KPIs in one row."""
    return headlines.executive_summary(load_scope(spark, data_dir))


def headline_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, mean score, critical count and high-risk share in one row."""
    return headlines.compute_risk_measures(load_scope(spark, data_dir))
