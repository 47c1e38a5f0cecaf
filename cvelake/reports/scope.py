"""Shared inputs for the gold reports, based on each CVE's *scored rows*.

A CVE's scored rows are the Cartesian product of its v2, v3 and v4 ratings, with nulls for a missing
family. v2 and v3 ratings are included only from the primary source. The *best* score or severity of
a scored row is the first non-null value among v4, v3 and v2.

Row-level reports use `Scope.rows`. Aggregate reports never materialize the Cartesian product:
`Scope.mix` pre-aggregates each family and multiplies the aggregates, which gives the same results
with one row per CVE regardless of its number of ratings.

A *staged* scope materializes shared intermediate results once, so that multiple reports can reuse them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.defaults import PRIMARY_SOURCE
from cvelake.functions.cvss import (
    FAMILIES,
    VECTOR_COMPONENTS_EXPR,
    SEVERITIES,
    base_metric_exprs,
    get_version_family,
    is_in_family,
    extract_metric,
)
from cvelake.functions.sql import columns, literal, literals, alias_expressions
from cvelake.operators.parallel import side_by_side
from cvelake.operators.skew import salted_multiway_join, plan_salt_grids
from cvelake.operators.staging import stage_table
from cvelake.plans.gold import Gold

FAMILY_PRECEDENCE = ("v4", "v3", "v2")
FACT_ID_COLUMNS = {family: f"cvss_{family}_id" for family in FAMILIES}

# Aggregate expressions over `Scope.mix`.
MAX_SCORE_EXPR = "max(best_max)"
MIN_SCORE_EXPR = "min(best_min)"

HIGH_RISK_THRESHOLD = 7
SEVERITY_NAMES = tuple(severity.lower() for severity in SEVERITIES)

# CVSS vector metrics that reports group scored rows by; v2 has no `PR` or `UI`.
BREAKDOWN_METRICS = {
    "v3": ("AV", "AC", "C", "I", "A", "PR", "UI"),
    "v2": ("AV", "AC", "C", "I", "A"),
}

# Sum scores as whole tenths so that means don't depend on row order.
_ADDITIVE_AGGREGATES = dict(
    facts="count(*)",
    scores="count(cvss_score)",
    tenths="sum(tenths)",
    high_risk=f"count_if(cvss_score >= {HIGH_RISK_THRESHOLD})",
    severities="count(cvss_severity)",
    exploit_scores="count(cvss_exploitability_score)",
    exploit_tenths="sum(exploit_tenths)",
    **{
        severity.lower(): f"count_if(cvss_severity = '{severity}')"
        for severity in SEVERITIES
    },
)
_RATING_AGGREGATES = _ADDITIVE_AGGREGATES | dict(
    max="max(cvss_score)", min="min(cvss_score)"
)

_CVE_ATTRIBUTE_COLUMNS = (
    "cve_id",
    "category",
    "predicted_category",
    "published_date",
    "cve_year",
    "remotely_exploit",
)
_RATING_COLUMNS = (
    "* EXCEPT (source_id, created_at, pieces)",
    f"{get_version_family('cvss_version')} AS family",
)

FamilyColumns = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class Scope:
    """A gold snapshot, with the as-of date and primary rating source used by reports."""

    gold: Gold
    today: date
    primary_source: str = PRIMARY_SOURCE
    is_staged: bool = False
    staged_ratings: DataFrame | None = None

    def staged(self) -> "Scope":
        """Return a scope with shared inputs materialized eagerly, so concurrent reports don't race to compute them."""
        gold = self.gold
        run_concurrently = partial(side_by_side, gold.cves.sparkSession)
        ratings, *_ = run_concurrently(
            lambda: stage_table(
                self._counted_facts(FAMILIES).selectExpr(*_RATING_COLUMNS),
                partition_by="family",
            ),
            *(
                lambda: gold.facts_by_cve.hot,
                lambda: gold.bridge_by_cve.hot,
                lambda: gold.bridge_by_product.hot,
            ),
        )
        scope = replace(self, is_staged=True, staged_ratings=ratings)
        run_concurrently(
            lambda: scope.per_product,
            lambda: scope.rows,
            lambda: scope._breakdown_mix,
            lambda: scope.link_counts,
        )
        return scope

    def with_staged_mix(self) -> "Scope":
        """Like `staged`, but eagerly materialize only `mix`, for aggregate-only reports."""
        scope = replace(self, is_staged=True)
        side_by_side(self.gold.cves.sparkSession, lambda: scope.mix)
        return scope

    def only(self, cve_ids: DataFrame, bridge: DataFrame | None = None) -> "Scope":
        """Return an unstaged scope filtered to `cve_ids`; see `Gold.only`."""
        return replace(
            self,
            gold=self.gold.only(cve_ids, bridge),
            is_staged=False,
            staged_ratings=None,
        )

    def months_ago(self, months: int) -> str:
        return f"add_months({literal(self.today)}, -{months})"

    def recent_mix(self, months: int) -> DataFrame:
        """Return `mix` filtered to CVEs published `months` months ago or later."""
        first_year = (12 * self.today.year + self.today.month - 1 - months) // 12
        scope = (
            self
            if self.is_staged
            else replace(self, gold=self.gold.skipping_years_before(first_year))
        )
        return scope.mix.filter(f"published_date >= {self.months_ago(months)}")

    @cached_property
    def mix(self) -> DataFrame:
        """One row per CVE, with its main attributes and aggregates over its scored rows.

        The aggregates are `scored_rows`; `best_scores`, `best_tenths`, `best_max` and `best_min`; one
        count per name in `SEVERITY_NAMES`; and per-family aggregates such as `v3_facts`.
        """
        return self._kept(self.mix_by({}))

    @cached_property
    def rows(self) -> DataFrame:
        """The scored rows, with each family's fact ID and `fact_column_exprs`, and the best `cvss_score` and `cvss_severity`."""
        cves = self.gold.cves.drop("loaded_at", "created_at")
        return self._kept(
            self.rows_with(
                cves, {family: fact_column_exprs(family) for family in FAMILIES}
            )
        )

    @cached_property
    def per_product(self) -> DataFrame:
        """One row per linked product, with its vendor and aggregates over the scored rows of its links."""
        measures = dict(
            total_cves="count(*)",
            **severity_count_exprs("{}_count"),
            avg_cvss_score=mean_score_expr(),
            max_cvss_score=MAX_SCORE_EXPR,
            min_cvss_score=MIN_SCORE_EXPR,
            remote_exploit_count="sum(if(remotely_exploit, scored_rows, 0))",
            first_cve_date="min(published_date)",
            last_cve_date="max(published_date)",
            last_cve_year="max(cve_year)",
        )
        return self._kept(self.gold.per_product(self.mix, measures))

    @cached_property
    def link_counts(self) -> DataFrame:
        """The result of `Gold.link_counts`, shared across reports."""
        return self._kept(self.gold.link_counts())

    def mix_by_metrics(
        self, metrics_by_family: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Call `mix_by` with a subset of each family's `BREAKDOWN_METRICS`, as columns like `v3_metric_AV`.

        A staged scope groups by all the metrics once; rolling up that finer grain gives the same totals. Of the
        per-family aggregates it keeps only the exploitability ones, which have no cross-family equivalent.
        """
        return (
            self._breakdown_mix
            if self.is_staged
            else self.mix_by(_metric_columns(metrics_by_family))
        )

    def mix_by(self, group_by: FamilyColumns) -> DataFrame:
        """Like `mix`, but also group by named expressions over each family's facts.

        Returns one row per CVE and combination of their values, aggregating the matching scored rows.
        """
        cve_stats = self.gold.cves.selectExpr(*_CVE_ATTRIBUTE_COLUMNS)
        if ungrouped_families := [
            family for family in FAMILIES if family not in group_by
        ]:
            cve_stats = cve_stats.join(
                self._tally(ungrouped_families, {}), "cve_id", "left"
            )
        for family, group_keys in group_by.items():
            cve_stats = cve_stats.join(
                self._tally([family], group_keys), "cve_id", "left"
            )
        additive_columns = [
            f"{family}_{name}" for family in FAMILIES for name in _ADDITIVE_AGGREGATES
        ]
        filled = cve_stats.selectExpr(
            f"* EXCEPT ({', '.join(additive_columns)})",
            *(f"coalesce({name}, 0) AS {name}" for name in additive_columns),
            *(f"greatest({family}_facts, 1) AS {family}_rows" for family in FAMILIES),
        )
        return filled.selectExpr(
            "*",
            *alias_expressions(
                scored_rows=_row_count_expr(FAMILIES),
                best_scores=scored_row_sum_expr("scores", known="scores"),
                best_tenths=scored_row_sum_expr("tenths", known="scores"),
                best_max=_best_score_extreme_expr("greatest", "max"),
                best_min=_best_score_extreme_expr("least", "min"),
                **{
                    name: scored_row_sum_expr(name, known="severities")
                    for name in SEVERITY_NAMES
                },
            ),
        )

    def rows_with(
        self, cves: DataFrame, extra_columns: FamilyColumns, merge_equal: bool = False
    ) -> DataFrame:
        """Return the scored rows for `cves`, with `extra_columns` evaluated over each family's facts.

        If `merge_equal` is set, deduplicate the facts of each CVE and family on the selected columns.
        """
        skew = self.gold.facts_by_cve
        ratings_by_id_column = {}
        for family, id_column in FACT_ID_COLUMNS.items():
            projection = {
                f"cvss_{family}_score": "cvss_score",
                f"cvss_{family}_severity": "cvss_severity",
            }
            projection |= extra_columns.get(family, {})
            ratings = self._counted_facts([family]).selectExpr(
                "cve_id", *alias_expressions(**projection), "fact_id"
            )
            if merge_equal:
                ratings = (
                    skew.cluster(ratings)
                    .groupBy("cve_id", *projection)
                    .agg(*columns(fact_id="min(fact_id)"))
                )
            ratings_by_id_column[id_column] = ratings.withColumnRenamed(
                "fact_id", id_column
            )
        rows = salted_multiway_join(
            "cve_id", ratings_by_id_column, parents=cves, ways=self._rating_grids
        )
        coalesce_args = {
            name: ", ".join(f"cvss_{family}_{name}" for family in FAMILY_PRECEDENCE)
            for name in ("score", "severity")
        }
        return rows.selectExpr(
            "*",
            *(
                f"coalesce({args}) AS cvss_{name}"
                for name, args in coalesce_args.items()
            ),
        )

    def _kept(self, df: DataFrame) -> DataFrame:
        return stage_table(df) if self.is_staged else df

    @cached_property
    def _breakdown_mix(self) -> DataFrame:
        redundant_columns = (
            f"{family}_{name}"
            for family in FAMILIES
            for name in _RATING_AGGREGATES
            if not name.startswith("exploit")
        )
        return self._kept(
            self.mix_by(_metric_columns(BREAKDOWN_METRICS)).drop(*redundant_columns)
        )

    @cached_property
    def _rating_grids(self) -> dict:
        """Salt grids that spread CVEs with many ratings across tasks; independent of the selected columns."""
        return plan_salt_grids(
            "cve_id",
            [self._counted_facts([family]) for family in FACT_ID_COLUMNS],
            least_rows=1,
        )

    @cached_property
    def _primary_ids(self) -> list[int]:
        """The primary source's IDs, used as a scan filter rather than a join because most facts have that source."""
        matching_sources = self.gold.sources.filter(
            F.col("source_name") == self.primary_source
        )
        return [row.source_id for row in matching_sources.collect()]

    def _counted_facts(self, families: Sequence[str]) -> DataFrame:
        if self.staged_ratings is not None:
            return self.staged_ratings.filter(
                f"family IN ({literals(families)})"
            ).selectExpr("*", VECTOR_COMPONENTS_EXPR)
        source_filter = f"source_id IN ({literals(self._primary_ids or [None])}) OR {is_in_family('cvss_version', 'v4')}"
        return self.gold.facts.filter(
            f"{is_in_family('cvss_version', *families)} AND ({source_filter})"
        ).selectExpr("*", VECTOR_COMPONENTS_EXPR)

    def _tally(
        self, families: Sequence[str], group_keys: Mapping[str, str]
    ) -> DataFrame:
        tenths_exprs = alias_expressions(
            tenths="double(10 * cvss_score)",
            exploit_tenths="double(10 * cvss_exploitability_score)",
        )
        family_flags = (
            f"{is_in_family('cvss_version', family)} AS is_{family}"
            for family in families
        )
        facts = self._counted_facts(families).selectExpr(
            "*", *tenths_exprs, *family_flags, *alias_expressions(**group_keys)
        )
        measures = {
            f"{family}_{name}": f"{aggregate} FILTER (WHERE is_{family})"
            for family in families
            for name, aggregate in _RATING_AGGREGATES.items()
        }
        clustered = self.gold.facts_by_cve.cluster(facts) if group_keys else facts
        return clustered.groupBy("cve_id", *group_keys).agg(*columns(**measures))


def fact_column_exprs(family: str) -> dict[str, str]:
    """Return one family's scored-row columns as named expressions over its facts."""
    fields = {"version": "cvss_version"} if family == "v3" else {}
    fields |= {
        "score": "cvss_score",
        "severity": "cvss_severity",
        "vector": "cvss_vector",
    }
    projection = {
        f"cvss_{family}_{name}": column for name, column in fields.items()
    } | base_metric_exprs(family)
    if family != "v4":
        projection |= {
            f"cvss_{family}_{name}": f"cvss_{name}_score"
            for name in ("exploitability", "impact")
        }
    return projection


def scored_row_sum_expr(
    measure: str, known: str, families: Sequence[str] = FAMILY_PRECEDENCE
) -> str:
    """Build an expression that sums `measure` over the scored rows represented by one `Scope.mix` row.

    Each scored row contributes the first non-null value among `families`; `known` names the aggregate
    that counts the facts with a non-null value. Such a fact counts once per combination of the other
    families, while the combinations of a fact with a null value fall back to the next family.
    """
    total = f"{families[-1]}_{measure}"
    for index in reversed(range(len(families) - 1)):
        family, fallback_families = families[index], families[index + 1 :]
        total = f"{family}_{measure} * {_row_count_expr(fallback_families)} + ({family}_rows - {family}_{known}) * ({total})"
    return f"({total}) * {_row_count_expr([family for family in FAMILIES if family not in families])}"


def mean_score_expr(times: str = "1") -> str:
    """Build an aggregate over `Scope.mix` for the mean best score, weighting each row by `times`."""
    return f"try_divide(sum({times} * best_tenths), 10 * sum({times} * best_scores))"


def severity_count_exprs(
    pattern: str, severities: Sequence[str] = SEVERITY_NAMES, times: str = "1"
) -> dict[str, str]:
    """Build aggregates over `Scope.mix` that count scored rows by best severity, named by a `pattern` like `{}_count`."""
    return {pattern.format(name): f"sum({times} * {name})" for name in severities}


def _metric_columns(metrics_by_family: Mapping[str, Sequence[str]]) -> FamilyColumns:
    return {
        family: {
            f"{family}_metric_{metric}": extract_metric(family, metric)
            for metric in metrics_by_family[family]
        }
        for family in metrics_by_family
    }


def _row_count_expr(families: Sequence[str]) -> str:
    return " * ".join(f"{family}_rows" for family in families) or "1"


def _best_score_extreme_expr(sql_func: str, measure: str) -> str:
    """Build an expression for the min or max best score.

    A family's scores apply only if every higher-precedence family has a row with a null score.
    """
    v4_has_null = "v4_scores < v4_rows"
    v3_has_null = "v3_scores < v3_rows"
    return f"{sql_func}(v4_{measure}, if({v4_has_null}, v3_{measure}, NULL), if({v4_has_null} AND {v3_has_null}, v2_{measure}, NULL))"
