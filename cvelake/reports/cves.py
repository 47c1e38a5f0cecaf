"""CVE detail reports at the scored-row grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.cvss import FAMILIES, extract_metric
from cvelake.functions.sql import columns, case_when, literal, alias_expressions
from cvelake.operators.numbering import top_ranked
from cvelake.operators.skew import salted_multiway_join, plan_salt_grids
from cvelake.plans.gold import Gold
from cvelake.reports.scope import (
    FAMILY_PRECEDENCE,
    FACT_ID_COLUMNS,
    Scope,
    fact_column_exprs,
)

NEW_CVE_DAYS = 30
RECENT_CVE_DAYS = 90
OLD_CVE_DAYS = 730

# Age bucket labels mapped to their inclusive upper bounds in days.
AGE_BUCKETS = {
    "0-30 days": 30,
    "31-90 days": 90,
    "91-180 days": 180,
    "6-12 months": 365,
    "1-2 years": 730,
    "2-5 years": 1825,
}

# Timeline column names mapped to their CVSS metric keys.
TIMELINE_METRICS = {
    "attack_vector": "AV",
    "attack_complexity": "AC",
    "confidentiality_impact": "C",
    "integrity_impact": "I",
    "availability_impact": "A",
}

_IS_SEVERE = "cvss_severity IN ('CRITICAL', 'HIGH')"


def complete(scope: Scope) -> DataFrame:
    """Return every CVE with its v2, v3 and v4 ratings and the highest-precedence score and severity."""
    version_conditions = {
        f"CVSS {family.upper()}": f"cvss_{family}_score IS NOT NULL"
        for family in FAMILY_PRECEDENCE
    }
    return scope.rows.selectExpr(
        "cve_id",
        "title",
        "description",
        "category",
        "predicted_category",
        "published_date",
        "last_modified",
        "cve_year",
        "remotely_exploit",
        "source_identifier",
        *(
            name
            for family in FAMILIES
            for name in (FACT_ID_COLUMNS[family], *fact_column_exprs(family))
        ),
        *alias_expressions(
            best_cvss_score="cvss_score",
            best_cvss_severity="coalesce(cvss_severity, 'UNKNOWN')",
            primary_cvss_version=case_when(version_conditions, otherwise="NO CVSS"),
        ),
    )


def with_products(scope: Scope) -> DataFrame:
    """Join CVEs to their affected products, including product and vendor totals."""
    gold = scope.gold
    products_df = gold.products_with_link_counts(scope.link_counts).withColumnRenamed(
        "links", "product_total_cves"
    )
    vendor_totals_df = products_df.groupBy("vendor_id").agg(
        *columns(
            vendor_total_products="count(*)",
            vendor_total_cves="sum(product_total_cves)",
        )
    )
    catalog_df = gold.products_by_vendor.join(
        products_df, vendor_totals_df.join(gold.vendors, "vendor_id")
    )
    bridge_df = gold.bridge_with_products(catalog_df)
    salt_grids = plan_salt_grids("cve_id", [gold.bridge, scope.rows], least_rows=0)
    joined_df = salted_multiway_join(
        "cve_id",
        {"bridge_id": bridge_df, ", ".join(FACT_ID_COLUMNS.values()): scope.rows},
        ways=salt_grids,
    )
    return joined_df.selectExpr(
        "bridge_id",
        "cve_id",
        "title AS cve_title",
        "category AS cve_category",
        "predicted_category",
        "published_date",
        "cve_year",
        "remotely_exploit",
        "product_id",
        "product_name",
        "product_total_cves",
        "vendor_id",
        "vendor_name",
        "vendor_total_products",
        "vendor_total_cves",
        "cvss_score",
        "cvss_severity",
        "linked_at AS relationship_created",
    )


def version_comparison(scope: Scope) -> DataFrame:
    """Compare scores across CVSS families and flag severity changes from v2 to v3."""
    change_conditions = {
        "Same": "cvss_v2_severity = cvss_v3_severity",
        "Changed": "cvss_v2_severity != cvss_v3_severity",
    }
    return scope.rows.filter("cvss_score IS NOT NULL").selectExpr(
        "cve_id",
        "title",
        "published_date",
        "cve_year",
        "cvss_v2_score",
        "cvss_v2_severity",
        "cvss_v3_score",
        "cvss_v3_severity",
        "cvss_v3_version",
        "cvss_v4_score",
        "cvss_v4_severity",
        "cvss_v3_score - cvss_v2_score AS score_difference_v3_vs_v2",
        f"{case_when(change_conditions, otherwise='N/A')} AS severity_change",
        *(
            f"int(cvss_{family}_score IS NOT NULL) AS has_{family}"
            for family in FAMILIES
        ),
    )


def age(scope: Scope) -> DataFrame:
    """Return each CVE's age, age bucket and triage priority."""
    bucket_conditions = {
        name: f"days_since_published <= {days}" for name, days in AGE_BUCKETS.items()
    }
    priority_conditions = {
        "Urgent - New Critical": f"days_since_published <= {NEW_CVE_DAYS} AND {_IS_SEVERE}",
        "High Priority - Recent Critical": f"days_since_published <= {RECENT_CVE_DAYS} AND cvss_severity = 'CRITICAL'",
        "Review - Old High Severity": f"days_since_published > {OLD_CVE_DAYS} AND {_IS_SEVERE}",
    }
    return _scored_rows_with_age(scope).selectExpr(
        "cve_id",
        "title",
        "published_date",
        "cve_year",
        "days_since_published",
        "round(days_since_published / 365.25d, 1) AS years_since_published",
        f"{case_when(bucket_conditions, otherwise='5+ years')} AS age_category",
        "cvss_score",
        "cvss_severity",
        f"{case_when(priority_conditions, otherwise='Standard')} AS priority_status",
        "remotely_exploit",
    )


def find_urgent_and_overdue(scope: Scope) -> DataFrame:
    """Return new critical CVEs that need action and old high or critical CVEs that need review."""
    alert_conditions = {
        "urgent": f"days_since_published <= {NEW_CVE_DAYS} AND cvss_severity = 'CRITICAL'",
        "overdue": f"days_since_published > {OLD_CVE_DAYS} AND {_IS_SEVERE}",
    }
    return (
        _scored_rows_with_age(scope)
        .filter(" OR ".join(alert_conditions.values()))
        .selectExpr(
            "cve_id",
            "title",
            "published_date",
            "days_since_published",
            "cvss_score",
            "cvss_severity",
            "remotely_exploit",
            f"{case_when(alert_conditions)} AS alert_kind",
        )
    )


def timeline(scope: Scope) -> DataFrame:
    """Return CVEs with calendar fields, affected product and vendor counts, and key CVSS metrics.

    Ratings with identical projected values are deduplicated.
    """
    gold = scope.gold
    metric_exprs = {
        family: {
            f"{family}_{name}": extract_metric(family, key)
            for name, key in TIMELINE_METRICS.items()
        }
        for family in ("v2", "v3")
    }
    bridge_df = gold.bridge_with_products(gold.catalog).select(
        "cve_id", "vendor_id", "product_id"
    )
    affected_counts_df = (
        gold.bridge_by_cve.cluster(bridge_df)
        .distinct()
        .groupBy("cve_id")
        .agg(*columns(products="count(*)", vendors="count(DISTINCT vendor_id)"))
    )
    return scope.rows_with(
        gold.cves.join(affected_counts_df, "cve_id", "left"),
        metric_exprs,
        merge_equal=True,
    ).selectExpr(
        "cve_id",
        "published_date",
        "date(published_date) AS published_date_only",
        "last_modified",
        "cve_year",
        *alias_expressions(
            published_month="month(published_date)",
            published_quarter="quarter(published_date)",
            year_month="left(string(date(published_date)), 7)",
            year_quarter="concat(cve_year, '-Q', quarter(published_date))",
        ),
        "title",
        "category",
        "predicted_category",
        "remotely_exploit",
        "cvss_score",
        "cvss_severity",
        *alias_expressions(
            affected_products_count="coalesce(products, 0)",
            affected_vendors_count="coalesce(vendors, 0)",
        ),
        *(f"coalesce(v3_{name}, v2_{name}) AS {name}" for name in TIMELINE_METRICS),
    )


def get_top_critical_ratings(gold: Gold, count: int) -> DataFrame:
    """Return the `count` highest-scoring critical CVSS 3.1 ratings across all sources."""
    ratings_df = gold.facts_with(gold.cves.select("cve_id", "title"))
    critical_df = ratings_df.filter(
        "cvss_version = 'CVSS 3.1' AND cvss_severity = 'CRITICAL' AND cvss_score IS NOT NULL"
    )
    projected_df = critical_df.select(
        "cve_id", "title", "cvss_score", "cvss_severity", "fact_id"
    )
    return top_ranked(
        projected_df, [F.desc("cvss_score"), "cve_id", "fact_id"], count, "score_rank"
    ).drop("fact_id")


def _scored_rows_with_age(scope: Scope) -> DataFrame:
    return scope.rows.selectExpr(
        "*",
        f"datediff({literal(scope.today)}, date(published_date)) AS days_since_published",
    )
