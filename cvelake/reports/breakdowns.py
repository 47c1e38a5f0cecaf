"""Reports that aggregate scored rows by category, CVSS vector metrics or severity."""

from pyspark.sql import DataFrame

from cvelake.functions.sql import columns, case_when, lookup
from cvelake.operators.projection import with_global_aggregate
from cvelake.operators.staging import stage
from cvelake.plans.silver import UNLABELLED_CATEGORY
from cvelake.reports.scope import (
    MAX_SCORE_EXPR,
    MIN_SCORE_EXPR,
    SEVERITY_NAMES,
    Scope,
    mean_score_expr,
    scored_row_sum_expr,
    severity_count_exprs,
)

# Dashboard display labels for each metric's values.
ATTACK_VECTORS = {
    "N": "Network",
    "A": "Adjacent Network",
    "L": "Local",
    "P": "Physical",
}
IMPACT_LEVELS = {"H": "High", "L": "Low", "N": "None/Partial", "P": "None/Partial"}
COMPLEXITY_LEVELS = {
    "L": "Low Complexity",
    "M": "Medium Complexity",
    "H": "High Complexity",
}
PRIVILEGE_LEVELS = {"N": "None Required", "L": "Low Privileges", "H": "High Privileges"}
INTERACTION_LEVELS = {"N": "No Interaction", "R": "Requires Interaction"}

_IMPACT_METRICS = {"confidentiality": "C", "integrity": "I", "availability": "A"}


def by_category(scope: Scope) -> DataFrame:
    """Aggregate CVEs by predicted category, falling back to the labelled category."""
    category_expr = f"coalesce(predicted_category, nullif(category, '{UNLABELLED_CATEGORY}'), 'uncategorized')"
    return scope.mix.groupBy(*columns(category_name=category_expr)).agg(
        *columns(
            total_cves="count(*)",
            remote_exploit_count="count_if(remotely_exploit)",
            **severity_count_exprs("{}_severity", SEVERITY_NAMES[::-1]),
            avg_cvss_score=mean_score_expr(),
            max_cvss_score=MAX_SCORE_EXPR,
            min_cvss_score=MIN_SCORE_EXPR,
            first_cve_date="min(published_date)",
            last_cve_date="max(published_date)",
            latest_year="max(cve_year)",
        )
    )


def attack_vectors(scope: Scope) -> DataFrame:
    """Aggregate CVEs by attack vector; a CVE whose ratings disagree is counted under each vector."""
    stats_df = _rating_stats_by_metrics(scope, dict(attack_vector="AV")).filter(
        "attack_vector IS NOT NULL"
    )
    label_expr = lookup("attack_vector", ATTACK_VECTORS, "Unknown")
    return stats_df.groupBy("attack_vector").agg(
        *columns(
            attack_vector_name=label_expr,
            total_cves="count(DISTINCT cve_id)",
            **severity_count_exprs("{}_count"),
            avg_cvss_score=mean_score_expr(),
            max_cvss_score=MAX_SCORE_EXPR,
            recent_cves_last_year=f"sum(if(cve_year >= {scope.today.year - 1}, scored_rows, 0))",
        )
    )


def cia_impact(scope: Scope) -> DataFrame:
    """Aggregate CVEs by confidentiality, integrity and availability impact.

    The dashboards have no label for the CVSS v2 value `C` (complete), so it maps to `Unknown`.
    """
    impact_metrics = {f"{name}_impact": key for name, key in _IMPACT_METRICS.items()}
    stats_df = _rating_stats_by_metrics(scope, impact_metrics).filter(
        f"coalesce({', '.join(impact_metrics)}) IS NOT NULL"
    )
    totals_df = stats_df.groupBy(*impact_metrics).agg(
        *columns(total_cves="count(DISTINCT cve_id)", avg_cvss_score=mean_score_expr())
    )
    impact_exprs = [
        expr
        for name in _IMPACT_METRICS
        for expr in (
            f"{name}_impact",
            f"{lookup(f'{name}_impact', IMPACT_LEVELS, 'Unknown')} AS {name}_level",
        )
    ]
    impact_type_expr = case_when(
        {"Full CIA Impact": " AND ".join(f"{name} = 'H'" for name in impact_metrics)},
        "Partial Impact",
    )
    return totals_df.selectExpr(
        *impact_exprs,
        "total_cves",
        "avg_cvss_score",
        f"{impact_type_expr} AS impact_type",
    )


def exploitability(scope: Scope) -> DataFrame:
    """Aggregate CVEs by attack complexity, privileges and user interaction, including an easy-to-exploit count."""
    stats_df = _rating_stats_by_metrics(
        scope,
        dict(attack_complexity="AC"),
        v3_only=dict(privileges_required="PR", ui="UI"),
    )
    rated_df = stats_df.filter("attack_complexity IS NOT NULL").selectExpr(
        "*", "coalesce(ui, 'N/A') AS user_interaction"
    )
    score_tenths_expr = scored_row_sum_expr(
        "exploit_tenths", known="exploit_scores", families=("v3", "v2")
    )
    score_count_expr = scored_row_sum_expr(
        "exploit_scores", known="exploit_scores", families=("v3", "v2")
    )
    is_easy_to_exploit = "attack_complexity = 'L' AND privileges_required = 'N' AND user_interaction = 'N'"
    agg_exprs = dict(
        total_cves="count(DISTINCT cve_id)",
        avg_cvss_score=mean_score_expr(),
        avg_exploitability_score=f"try_divide(sum({score_tenths_expr}), 10 * sum({score_count_expr}))",
        easy_to_exploit_count=f"sum(if({is_easy_to_exploit}, scored_rows, 0))",
        **severity_count_exprs("{}_count", ["critical", "high"]),
    )
    totals_df = rated_df.groupBy(
        "attack_complexity", "privileges_required", "user_interaction"
    ).agg(*columns(**agg_exprs))
    return totals_df.selectExpr(
        "attack_complexity",
        f"{lookup('attack_complexity', COMPLEXITY_LEVELS, 'Unknown')} AS complexity_level",
        "privileges_required",
        f"{lookup('privileges_required', PRIVILEGE_LEVELS, 'Not Applicable')} AS privilege_level",
        "user_interaction",
        f"{lookup('user_interaction', INTERACTION_LEVELS, 'Unknown')} AS interaction_level",
        *agg_exprs,
    )


def compute_severity_shift(scope: Scope) -> DataFrame:
    """Compute severity transitions and mean score differences from v2 to v3 for CVEs rated in both."""
    severity_cols = ("cvss_v2_severity", "cvss_v3_severity")
    stats_df = scope.mix_by(
        {
            "v2": {severity_cols[0]: "cvss_severity"},
            "v3": {severity_cols[1]: "cvss_severity"},
        }
    )
    score_diff_expr = "sum(v4_rows * (v3_tenths * v2_scores - v2_tenths * v3_scores))"
    transitions_df = (
        stats_df.dropna(subset=severity_cols)
        .groupBy(*severity_cols)
        .agg(
            *columns(
                scored_rows="sum(scored_rows)",
                total_cves="count(*)",
                avg_score_difference=f"try_divide({score_diff_expr}, 10 * sum(v4_rows * v3_scores * v2_scores))",
            )
        )
    )
    return with_global_aggregate(
        stage(transitions_df), "covered", "sum(scored_rows)"
    ).selectExpr(
        *severity_cols,
        "scored_rows",
        "total_cves",
        "scored_rows / covered AS share",
        "avg_score_difference",
    )


def _rating_stats_by_metrics(
    scope: Scope, metrics: dict[str, str], v3_only: dict[str, str] | None = None
) -> DataFrame:
    """Return per-CVE rating statistics split by `metrics`, taking each from v3 and falling back to v2."""
    v3_only = v3_only or {}
    stats_df = scope.mix_by_metrics(
        {"v3": [*metrics.values(), *v3_only.values()], "v2": [*metrics.values()]}
    )
    metric_exprs = (
        f"coalesce(v3_metric_{key}, v2_metric_{key}) AS {name}"
        for name, key in metrics.items()
    )
    return stats_df.selectExpr(
        "*",
        *metric_exprs,
        *(f"v3_metric_{key} AS {name}" for name, key in v3_only.items()),
    )
