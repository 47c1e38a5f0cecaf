"""Incremental maintenance of the yearly, monthly and vendor views.

A refresh subtracts each changed CVE's old contribution and adds its new one. This is the
summary-delta method (Mumick, Quass and Mumick, "Maintenance of Data Cubes and Summary
Tables in a Warehouse", 1997). A view's columns are derived from three kinds of measures:

- *Sums* are updated by adding the delta. A mean is stored as a count and a sum in whole tenths.
- *Distinct counts* of products and vendors are derived from `reach`, the group's link count per product.
- *Min/max* values can't be subtracted. A group is rescanned if a removed contribution held its min or max.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from cvelake.functions.cvss import FAMILIES
from cvelake.functions.numbers import ratio
from cvelake.functions.sql import columns, alias_expressions
from cvelake.operators.projection import with_columns
from cvelake.operators.skew import salted_join
from cvelake.operators.staging import stage_with_metrics, stage_table
from cvelake.plans.gold import Gold, stage_distinct_ids
from cvelake.plans.silver import UNLABELLED_CATEGORY
from cvelake.reports.scope import SEVERITY_NAMES, Scope, scored_row_sum_expr
from cvelake.reports.trends import with_month_start
from cvelake.reports.vendors import RISK_WEIGHTS

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


class ViewState(NamedTuple):
    """A view's aggregates, one row per group, and its per-product link counts if it needs distinct counts."""

    totals: DataFrame
    reach: DataFrame | None


class RefreshResult(NamedTuple):
    """The refreshed view state, with the number of groups changed and the number rescanned for min/max."""

    summary: ViewState
    changed_groups: int
    rescanned_groups: int


@dataclass(frozen=True)
class IncrementalView:
    """An incrementally maintained aggregate view, grouped by `key`.

    `shares` returns one row per CVE and group, over which `sums` and `extremes` are aggregated. Each
    entry in `extremes` pairs `min` or `max` with a column. `members` filters a scope to the given
    groups, `reach` rolls `count_links` up to the groups, and `show` derives the output columns
    from the totals.
    """

    key: str
    shares: Callable[[Scope], DataFrame]
    sums: Mapping[str, str]
    show: Callable[[DataFrame, Gold], DataFrame]
    extremes: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    members: Callable[[Scope, DataFrame], Scope] | None = None
    reach: Callable[[DataFrame], DataFrame] | None = None

    def summarize(self, scope: Scope, link_counts: DataFrame) -> ViewState:
        """Compute the full view state for `scope`, given its `count_links` result."""
        group_links = self.reach and self.reach(link_counts)
        return ViewState(
            stage_table(
                self._with_distinct_counts(self._totals(scope, 1), group_links)
            ),
            group_links,
        )

    def refresh(
        self,
        state: ViewState,
        old_scope: Scope,
        new_scope: Scope,
        full_scope: Scope,
        link_deltas: DataFrame,
    ) -> RefreshResult:
        """Apply a batch of CVE changes to `state`.

        `old_scope` and `new_scope` contain only the changed CVEs, before and after the change, while
        `full_scope` covers all current gold data. `link_deltas` is the `count_links` of `new_scope` minus
        that of `old_scope`. Groups with no changed CVE in either version are carried over unchanged.
        """
        retractions = self._totals(old_scope, -1).withColumnsRenamed(
            {name: f"lost_{name}" for name in self.extremes}
        )
        deltas = stage_table(_union_all([retractions, self._totals(new_scope, 1)]))
        changed_keys = deltas.select(self.key)
        retracted_extremes = {
            f"lost_{name}": f"max(lost_{name})" for name in self.extremes
        }
        partial_totals = _union_all(
            [
                state.totals.join(changed_keys, self.key, "left_semi"),
                deltas.selectExpr("*", "true AS is_new"),
            ]
        )
        measures = {
            name: f"sum({name})" for name in ("cves", *self.sums)
        } | retracted_extremes
        for name, (agg_func, _) in self.extremes.items():
            measures |= {
                name: f"{agg_func}({name})",
                f"new_{name}": f"{agg_func}({name}) FILTER (WHERE is_new)",
            }
        stale_conditions = (
            f"{name} = lost_{name} AND NOT {name} <=> new_{name}"
            for name in self.extremes
        )
        needs_rescan = f"cves > 0 AND ({' OR '.join(['false', *stale_conditions])})"
        aggregated, metrics = stage_with_metrics(
            partial_totals.groupBy(self.key).agg(*columns(**measures)),
            changed="count(*)",
            rescanned=f"count_if({needs_rescan})",
        )

        totals = aggregated.filter("cves > 0")
        if metrics["rescanned"]:
            totals = self._with_true_extremes(
                totals, aggregated.filter(needs_rescan).select(self.key), full_scope
            )
        updated_links = unaffected_links = None
        if self.reach:
            affected_links, unaffected_links = (
                salted_join(state.reach, changed_keys, self.key, "product_id", how)
                for how in ("left_semi", "left_anti")
            )
            grouped_links = _union_all(
                [affected_links, self.reach(link_deltas)]
            ).groupBy(self._reach_key)
            updated_links = stage_table(
                grouped_links.agg(*columns(links="sum(links)")).filter("links > 0")
            )
        updated_totals = self._with_distinct_counts(totals, updated_links).select(
            state.totals.columns
        )
        merged_totals = stage_table(
            state.totals.join(changed_keys, self.key, "left_anti").unionByName(
                updated_totals
            )
        )
        new_state = ViewState(
            merged_totals, updated_links and updated_links.unionByName(unaffected_links)
        )
        return RefreshResult(new_state, metrics["changed"], metrics["rescanned"])

    @property
    def _reach_key(self) -> list[str]:
        return list(dict.fromkeys([self.key, "vendor_id", "product_id"]))

    def _totals(self, scope: Scope, sign: int) -> DataFrame:
        sums = {
            name: f"{sign} * sum({expr})"
            for name, expr in {"cves": "1", **self.sums}.items()
        }
        extremes = {
            name: f"{agg_func}({column})"
            for name, (agg_func, column) in self.extremes.items()
        }
        return self.shares(scope).groupBy(self.key).agg(*columns(**sums, **extremes))

    def _with_distinct_counts(
        self, totals: DataFrame, group_links: DataFrame | None
    ) -> DataFrame:
        if group_links is None:
            return totals
        counts = group_links.groupBy(self.key).agg(
            *columns(products="count(*)", vendors="count(DISTINCT vendor_id)")
        )
        return totals.join(counts, self.key, "left").fillna(0, ["products", "vendors"])

    def _with_true_extremes(
        self, totals: DataFrame, group_keys: DataFrame, full_scope: Scope
    ) -> DataFrame:
        recomputed = self._totals(self.members(full_scope, group_keys), 1).join(
            group_keys, self.key, "left_semi"
        )
        extremes = recomputed.selectExpr(
            self.key, f"struct({', '.join(self.extremes)}) AS found"
        )
        joined = totals.join(extremes, self.key, "left")
        return with_columns(
            joined,
            **{name: f"nvl2(found, found.{name}, {name})" for name in self.extremes},
        )


def count_links(gold: Gold, less: Gold | None = None) -> DataFrame:
    """Count `links` per product and month, subtracting the counts of the `less` snapshot if given.

    `published_date` is truncated to the month. The result is staged because every `reach` rollup reads it.
    """

    def get_signed_links(snapshot: Gold, sign: int) -> DataFrame:
        month_expr = "trunc(date(published_date), 'month') AS published_date"
        return snapshot.links(
            snapshot.cves.selectExpr("cve_id", month_expr)
        ).selectExpr("*", f"{sign} AS sign")

    links = (
        get_signed_links(gold, 1)
        if less is None
        else get_signed_links(gold, 1).unionByName(get_signed_links(less, -1))
    )
    link_counts = links.groupBy("published_date", "vendor_id", "product_id").agg(
        *columns(links="sum(sign)")
    )
    return stage_table(link_counts.filter("links != 0"))


_DATE_EXTREMES = dict(
    first_cve_date=("min", "published_date"), last_cve_date=("max", "published_date")
)
_AVG_SCORE_EXPR = "try_divide(tenths, 10 * scores) AS avg_cvss_score"


def _weighted_sum_exprs(weight: str, severity_pattern: str) -> dict[str, str]:
    severity_exprs = {
        severity_pattern.format(name): f"{weight} * {name}" for name in SEVERITY_NAMES
    }
    return severity_exprs | dict(
        tenths=f"{weight} * best_tenths", scores=f"{weight} * best_scores"
    )


def _year_sum_exprs() -> dict[str, str]:
    sums = dict(categorized_cves=f"if(category != '{UNLABELLED_CATEGORY}', 1, 0)")
    sums["remote_exploit_cves"] = "if(remotely_exploit, 1, 0)"
    for family in FAMILIES:
        sums[f"cves_with_{family}"] = f"int({family}_facts > 0)"
        for measure in ("tenths", "scores", "high", "critical"):
            sums[f"{measure}_{family}"] = scored_row_sum_expr(
                measure, "facts", [family]
            )
    return sums


def _finalize_year_view(totals: DataFrame, _: Gold) -> DataFrame:
    select_exprs = [
        "cve_year",
        "cves AS total_cves",
        "categorized_cves",
        "remote_exploit_cves",
    ]
    for family in FAMILIES:
        mean_expr = f"try_divide(tenths_{family}, 10 * scores_{family})"
        select_exprs += [
            f"cves_with_{family}",
            f"{mean_expr} AS avg_cvss_{family}_score",
        ]
        select_exprs += [
            f"{name}_{family} AS {name}_severity_{family}"
            for name in ("high", "critical")
            if family != "v4"
        ]
    return totals.selectExpr(*select_exprs, *_DATE_EXTREMES)


def _filter_scope_by_years(scope: Scope, years: DataFrame) -> Scope:
    cves = scope.gold.cves.select("cve_id", "cve_year")
    return scope.only(
        stage_distinct_ids(salted_join(cves, years, "cve_year", "cve_id", "left_semi"))
    )


def _month_contributions(scope: Scope) -> DataFrame:
    bridge_counts = scope.gold.bridge.groupBy("cve_id").agg(
        *columns(bridge_rows="count(*)")
    )
    return (
        with_month_start(scope.mix)
        .join(bridge_counts, "cve_id", "left")
        .fillna(1, ["bridge_rows"])
    )


def _month_link_counts(link_counts: DataFrame) -> DataFrame:
    return with_month_start(link_counts).select(
        "month_start", "vendor_id", "product_id", "links"
    )


def _finalize_month_view(totals: DataFrame, _: Gold) -> DataFrame:
    return totals.selectExpr(
        "month_start",
        *alias_expressions(
            cve_year="year(month_start)",
            month_num="month(month_start)",
            total_cves="cves",
        ),
        "remote_cves",
        *(f"{name}_count" for name in SEVERITY_NAMES),
        _AVG_SCORE_EXPR,
        *alias_expressions(
            affected_vendors_count="vendors", affected_products_count="products"
        ),
    )


def _vendor_link_counts(link_counts: DataFrame) -> DataFrame:
    return stage_table(
        link_counts.groupBy("vendor_id", "product_id").agg(*columns(links="sum(links)"))
    )


def _vendor_contributions(scope: Scope) -> DataFrame:
    grouped_links = scope.gold.bridge_with_products(scope.gold.catalog).groupBy(
        "vendor_id", "cve_id"
    )
    return scope.gold.bridge_by_cve.join(
        grouped_links.agg(*columns(links="count(*)")), scope.mix, spread_by="vendor_id"
    )


def _filter_scope_by_vendors(scope: Scope, vendors: DataFrame) -> Scope:
    """Filter `scope` to the vendors' CVEs and bridge rows; their contributions need no other bridge rows."""
    gold = scope.gold
    products = stage_table(
        gold.products_by_vendor.join(gold.products, vendors, "left_semi").select(
            "product_id"
        )
    )
    bridge = stage_table(
        gold.bridge_with_products(products).select("bridge_id", "cve_id", "product_id")
    )
    return scope.only(stage_distinct_ids(bridge), bridge)


def _finalize_vendor_view(totals: DataFrame, gold: Gold) -> DataFrame:
    """Derive the vendor view's output columns.

    `total_products` comes from the product dimension because a vendor can gain a product without a link.
    """
    product_counts = gold.products.groupBy("vendor_id").agg(
        *columns(total_products="count(*)")
    )
    weighted_severity = " + ".join(
        f"{weight} * {name}_cves" for name, weight in RISK_WEIGHTS.items()
    )
    return (
        totals.join(gold.vendors, "vendor_id")
        .join(product_counts, "vendor_id")
        .selectExpr(
            *("vendor_id", "vendor_name", "total_products", "total_cves"),
            *alias_expressions(actual_cve_count="cves", affected_products="products"),
            *(f"{name}_cves" for name in SEVERITY_NAMES),
            *(
                _AVG_SCORE_EXPR,
                "max_cvss_score",
                f"{ratio(weighted_severity, 'cves')} AS risk_score",
                *_DATE_EXTREMES,
            ),
            "datediff(date(last_cve_date), date(first_cve_date)) AS days_with_cves",
        )
    )


INCREMENTAL_VIEWS = {
    "bi_cves_by_year": IncrementalView(
        "cve_year",
        lambda scope: scope.mix,
        _year_sum_exprs(),
        _finalize_year_view,
        extremes=_DATE_EXTREMES,
        members=_filter_scope_by_years,
    ),
    "bi_monthly_trends": IncrementalView(
        "month_start",
        _month_contributions,
        dict(remote_cves="if(remotely_exploit, 1, 0)")
        | _weighted_sum_exprs("bridge_rows", "{}_count"),
        _finalize_month_view,
        reach=_month_link_counts,
    ),
    "bi_vendor_risk": IncrementalView(
        "vendor_id",
        _vendor_contributions,
        dict(total_cves="links") | _weighted_sum_exprs("links", "{}_cves"),
        _finalize_vendor_view,
        extremes=dict(max_cvss_score=("max", "best_max")) | _DATE_EXTREMES,
        members=_filter_scope_by_vendors,
        reach=_vendor_link_counts,
    ),
}
