"""Registry of the named report views exposed to dashboards and SQL users."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cvelake.reports import breakdowns, cves, headlines, quality, trends, vendors
from cvelake.reports.scope import Scope

GOLD_VIEWS: dict[str, Callable[[Scope], DataFrame]] = {
    "bi_cve_complete": cves.complete,
    "bi_cve_products": cves.with_products,
    "bi_cves_by_year": trends.by_year,
    "bi_cves_by_category": breakdowns.by_category,
    "bi_vendor_risk": vendors.risk,
    "bi_product_vulnerability": vendors.product_vulnerability,
    "bi_monthly_trends": trends.monthly,
    "bi_version_comparison": cves.version_comparison,
    "bi_attack_vectors": breakdowns.attack_vectors,
    "bi_cia_impact": breakdowns.cia_impact,
    "bi_executive_summary": headlines.executive_summary,
    "bi_weekly_heatmap": trends.weekly_heatmap,
    "bi_vendor_product_matrix": vendors.product_matrix,
    "bi_exploitability": breakdowns.exploitability,
    "bi_cve_age": cves.age,
    "bi_cve_timeline": cves.timeline,
}

SILVER_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "silver_stats_by_year": quality.stats_by_year,
    "silver_stats_by_category": quality.stats_by_category,
    "silver_missing_cvss": lambda silver: quality.find_cves_missing_json(
        silver, "cvss_scores"
    ),
    "silver_missing_products": lambda silver: quality.find_cves_missing_json(
        silver, "affected_products"
    ),
    "category_confusion_matrix": quality.confusion_matrix,
    "top_predicted_categories": lambda silver: quality.get_top_predictions(silver, 20),
    "prediction_stats": quality.prediction_stats,
    "prediction_quality_report": quality.prediction_report,
}
