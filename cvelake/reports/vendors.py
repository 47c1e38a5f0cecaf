"""Vendor and product reports. A *link* is a bridge row whose CVE, product and vendor all exist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.cvss import extract_metric
from cvelake.functions.numbers import ratio
from cvelake.functions.sql import columns, case_when, literal, alias_expressions
from cvelake.operators.components import connected_components
from cvelake.operators.numbering import top_ranked
from cvelake.operators.projection import with_global_aggregate
from cvelake.operators.skew import salted_multiway_join, salted_join
from cvelake.operators.staging import stage
from cvelake.plans.gold import Gold
from cvelake.reports.scope import (
    MAX_SCORE_EXPR,
    SEVERITY_NAMES,
    Scope,
    mean_score_expr,
    severity_count_exprs,
)

# Weight of one scored row in a vendor's risk score, by severity.
RISK_WEIGHTS = {"critical": 10, "high": 5, "medium": 2, "low": 1}

# Status label -> maximum age in months of the product's latest CVE.
ACTIVITY_MONTHS = {"Active": 12, "Recent": 36}
THREAT_MONTHS = {"Active Threats": 6, "Recent History": 24}

# Product remediation priorities, evaluated in order; the first matching condition applies.
PRIORITY_LEVELS = {
    "P1 - Critical": "critical_cves > 0",
    "P2 - High": "high_cves > 10",
    "P3 - Monitor": "product_cves > 50",
}


def risk(scope: Scope) -> DataFrame:
    """Return each linked vendor's severity counts and `risk_score`, its weighted severity per distinct CVE."""
    product_counts = scope.gold.products.groupBy("vendor_id").agg(
        *columns(total_products="count(*)")
    )
    exposure = _compute_exposure(scope)
    leading_columns = [
        "vendor_id",
        "vendor_name",
        "total_products",
        "total_cves",
        "actual_cve_count",
        "affected_products",
    ]
    return exposure.join(product_counts, "vendor_id").selectExpr(
        *leading_columns, f"* EXCEPT ({', '.join(leading_columns)})"
    )


def get_riskiest_vendors(scope: Scope, limit: int) -> DataFrame:
    """Return the top vendors by risk score, along with the mean score across all linked vendors."""
    risk_scores = stage(
        _compute_exposure(scope).select(
            "vendor_id", "vendor_name", "actual_cve_count", "risk_score"
        )
    )
    top_vendors = top_ranked(
        risk_scores,
        [F.desc("risk_score"), "vendor_name", "vendor_id"],
        limit,
        "risk_rank",
    )
    return with_global_aggregate(
        top_vendors,
        "avg_vendor_risk",
        "avg(rint(100 * risk_score)) / 100",
        over=risk_scores,
    )


def product_vulnerability(scope: Scope) -> DataFrame:
    """Summarize each linked product's CVEs by severity, score, remote exploitability and recency."""
    leading_columns = ("product_id", "product_name", "vendor_id", "vendor_name")
    status_expr = _recency_bucket_expr(scope, ACTIVITY_MONTHS, otherwise="Old")
    return scope.per_product.selectExpr(
        *leading_columns,
        f"* EXCEPT ({', '.join(leading_columns)})",
        f"{status_expr} AS activity_status",
    )


def product_matrix(scope: Scope) -> DataFrame:
    """Assign a threat status and remediation priority to each linked product."""
    measures = dict(
        product_cves="total_cves",
        **{f"{name}_cves": f"{name}_count" for name in SEVERITY_NAMES},
        avg_cvss_score="avg_cvss_score",
        first_vulnerability="first_cve_date",
        latest_vulnerability="last_cve_date",
        latest_year="last_cve_year",
        threat_status=_recency_bucket_expr(
            scope, THREAT_MONTHS, otherwise="Legacy Vulnerabilities"
        ),
    )
    priority_expr = case_when(PRIORITY_LEVELS, otherwise="P4 - Low Priority")
    return scope.per_product.selectExpr(
        "vendor_id",
        "vendor_name",
        "product_id",
        "product_name",
        *alias_expressions(**measures),
    ).selectExpr("*", f"{priority_expr} AS priority_level")


def get_most_affected_products(gold: Gold, limit: int) -> DataFrame:
    """Return the top products by link count."""
    measures = dict(
        total_cves="count(*)",
        first_cve_date="min(published_date)",
        last_cve_date="max(published_date)",
    )
    products = gold.per_product(gold.cves, measures).select(
        "product_id", "vendor_name", "product_name", *measures
    )
    return top_ranked(
        products, [F.desc("total_cves"), "product_id"], limit, "product_rank"
    )


def compute_patch_priorities(scope: Scope) -> DataFrame:
    """Return products with high or critical CVEs of low attack complexity that need no privileges or user interaction."""
    is_severe = "cvss_severity IN ('CRITICAL', 'HIGH')"
    cve_stats = scope.mix_by(
        {
            "v4": dict(v4_severe=is_severe),
            "v3": dict(
                v3_severe=is_severe,
                v3_simple=f"{extract_metric('v3', 'AC')} = 'L'",
                unguarded=f"{extract_metric('v3', 'PR')} = 'N' AND {extract_metric('v3', 'UI')} = 'N'",
                network=f"{extract_metric('v3', 'AV')} = 'N'",
            ),
            "v2": dict(
                v2_severe=is_severe, v2_simple=f"{extract_metric('v2', 'AC')} = 'L'"
            ),
        }
    )
    high_priority = cve_stats.filter(
        "coalesce(v4_severe, v3_severe, v2_severe) AND coalesce(v3_simple, v2_simple) AND unguarded"
    )
    cves = high_priority.groupBy("cve_id", "published_date").agg(
        *columns(network="any(network)", score=MAX_SCORE_EXPR)
    )
    measures = dict(
        pressing_cves="count(*)",
        network_cves="count_if(network)",
        max_cvss_score="max(score)",
        latest_published="max(published_date)",
    )
    links = scope.gold.bridge_with(cves).select("product_id", *cves.columns).distinct()
    products = (
        links.groupBy("product_id")
        .agg(*columns(**measures))
        .join(scope.gold.catalog, "product_id")
    )
    return products.selectExpr("product_id", "vendor_name", "product_name", *measures)


def find_ratings_by_vendor_name(gold: Gold, name_substring: str) -> DataFrame:
    """Return CVSS 3.1 ratings for CVEs in the products of vendors whose name contains `name_substring`, ignoring case."""
    products = gold.catalog.filter(
        f"contains(lower(vendor_name), lower({literal(name_substring)}))"
    )
    links = gold.bridge_by_cve.join(gold.bridge_with_products(products), gold.cves)
    ratings = gold.facts.filter("cvss_version = 'CVSS 3.1'").select(
        "cve_id", "fact_id", "cvss_score"
    )
    rated_links = salted_multiway_join(
        "cve_id", {"bridge_id": links, "fact_id": ratings}
    )
    return rated_links.select(
        "cve_id", "published_date", "cvss_score", "vendor_name", "product_name"
    )


def find_connected_vendor_groups(gold: Gold) -> DataFrame:
    """Find the connected components of vendors that share CVEs, directly or transitively.

    Each CVE connects its vendors to the one with the lowest ID. This yields the same components as
    connecting all pairs, with only one edge per vendor.
    """
    cve_vendors = stage(
        gold.links(gold.cves.select("cve_id")).select("cve_id", "vendor_id").distinct()
    )
    anchors = cve_vendors.groupBy("cve_id").agg(
        *columns(anchor="min(vendor_id)", vendors="count(*)")
    )
    multi_vendor_cves = anchors.filter("vendors > 1")
    edges = salted_join(cve_vendors, multi_vendor_cves, "cve_id", "vendor_id")
    components = connected_components(edges, "vendor_id", "anchor").withColumnRenamed(
        "node", "vendor_id"
    )
    anchor_cve_counts = anchors.groupBy(*columns(vendor_id="anchor")).agg(
        *columns(cves="count(*)")
    )
    members = stage(
        gold.vendors.join(components, "vendor_id", "left")
        .join(anchor_cve_counts, "vendor_id", "left")
        .selectExpr(
            "vendor_id",
            "vendor_name",
            *alias_expressions(
                group_id="coalesce(root, vendor_id)", cves="coalesce(cves, 0)"
            ),
        )
    )
    group_stats = members.groupBy("group_id").agg(
        *columns(group_vendors="count(*)", group_cves="sum(cves)")
    )
    members_with_stats = salted_join(members, group_stats, "group_id", "vendor_id")
    return members_with_stats.select("vendor_id", "vendor_name", *group_stats.columns)


def _compute_exposure(scope: Scope) -> DataFrame:
    """Aggregate all vendor measures in one pass over the links, counting a CVE's scored rows once per link."""
    gold = scope.gold
    links = gold.bridge_by_cve.join(gold.bridge_with_products(gold.products), scope.mix)
    weighted_severity = " + ".join(
        f"{weight} * {name}" for name, weight in RISK_WEIGHTS.items()
    )
    vendor_stats = links.groupBy("vendor_id").agg(
        *columns(
            total_cves="count(*)",
            actual_cve_count="count(DISTINCT cve_id)",
            affected_products="count(DISTINCT product_id)",
            **severity_count_exprs("{}_cves"),
            avg_cvss_score=mean_score_expr(),
            max_cvss_score=MAX_SCORE_EXPR,
            risk_score=ratio(f"sum({weighted_severity})", "count(DISTINCT cve_id)"),
            first_cve_date="min(published_date)",
            last_cve_date="max(published_date)",
            days_with_cves="datediff(date(max(published_date)), date(min(published_date)))",
        )
    )
    return gold.vendors.join(vendor_stats, "vendor_id")


def _recency_bucket_expr(
    scope: Scope, max_age_months: dict[str, int], otherwise: str
) -> str:
    conditions = {
        label: f"last_cve_date >= {scope.months_ago(months)}"
        for label, months in max_age_months.items()
    }
    return case_when(conditions, otherwise)
