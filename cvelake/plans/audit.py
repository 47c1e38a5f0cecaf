"""Data quality checks for the constraints that Parquet doesn't enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cvelake.functions.cvss import (
    FAMILIES,
    VECTOR_COMPONENTS_EXPR,
    base_metric_exprs,
    is_in_family,
)
from cvelake.functions.numbers import extract_numeric_text
from cvelake.functions.sql import columns, alias_expressions
from cvelake.operators.staging import stage
from cvelake.plans.entries import MAX_SOURCE_NAME_LENGTH
from cvelake.plans.gold import Gold
from cvelake.schemas import (
    BRIDGE,
    DIM_CVE,
    DIM_PRODUCTS,
    DIM_SOURCE,
    DIM_VENDOR,
    FACTS,
    TableSpec,
)

# Maximum lengths of gold columns, in characters.
MAX_SEVERITY_LENGTH = 10
MAX_NAME_LENGTH = 255
MAX_ID_LENGTH = 20
MAX_CATEGORY_LENGTH = 50
METRIC_LENGTH_OVERRIDES = {"cvss_v4_ac": 2}

_SCORE_IN_RANGE = "cvss_score BETWEEN 0 AND 10"
# Cheap pre-filter: in most vectors only the version is longer than one character, so metric lookups can be skipped.
_HAS_LONG_VALUE = "pieces RLIKE ':(?<!/CVSS:)[^/]{2}'"

# Per table: (unique keys, non-null columns, maximum lengths).
KEY_CONSTRAINTS = {
    DIM_CVE: (
        [["cve_id"]],
        ["cve_id", "title", "published_date", "last_modified", "loaded_at"],
        dict(
            cve_id=MAX_ID_LENGTH,
            category=MAX_CATEGORY_LENGTH,
            predicted_category=MAX_CATEGORY_LENGTH,
        ),
    ),
    DIM_SOURCE: (
        [["source_id"], ["source_name"]],
        ["source_id", "source_name"],
        dict(source_name=MAX_SOURCE_NAME_LENGTH),
    ),
    DIM_VENDOR: (
        [["vendor_id"], ["vendor_name"]],
        ["vendor_id", "vendor_name"],
        dict(vendor_name=MAX_NAME_LENGTH),
    ),
    DIM_PRODUCTS: (
        [["product_id"], ["vendor_id", "product_name"]],
        ["product_id", "vendor_id", "product_name"],
        dict(product_name=MAX_NAME_LENGTH),
    ),
    FACTS: (
        [["fact_id"]],
        ["fact_id", "cve_id", "source_id", "cvss_vector"],
        dict(cvss_severity=MAX_SEVERITY_LENGTH),
    ),
    BRIDGE: (
        [["bridge_id"], ["cve_id", "product_id"]],
        ["bridge_id", "cve_id", "product_id"],
        {},
    ),
}


def has_long_metric(family_expr: str) -> str:
    """Build a predicate for whether `pieces` contains a metric too long for its column in the family's fact table."""
    branches = " ".join(
        f"WHEN '{family}' THEN "
        + " OR ".join(
            f"length({expr}) > {METRIC_LENGTH_OVERRIDES.get(name, 1)}"
            for name, expr in base_metric_exprs(family).items()
        )
        for family in FAMILIES
    )
    return f"CASE {family_expr} {branches} END"


def score_violations(scores: DataFrame) -> DataFrame:
    """Return one row per score entry and gold range or length constraint that it violates."""
    return _find_violations(
        scores.selectExpr("*", VECTOR_COMPONENTS_EXPR),
        score_range=f"({_SCORE_IN_RANGE}) IS NOT TRUE AND {extract_numeric_text('score_text')} IS NOT NULL",
        severity_length=f"length(cvss_severity) > {MAX_SEVERITY_LENGTH}",
        metric_length=f"{_HAS_LONG_VALUE} AND {has_long_metric('family')}",
    )


def product_violations(products: DataFrame) -> DataFrame:
    """Return one row per product entry and gold name length constraint that it violates."""
    return _find_violations(
        products,
        vendor_length=f"length(vendor_name) > {MAX_NAME_LENGTH}",
        product_length=f"length(product_name) > {MAX_NAME_LENGTH}",
    )


def unmapped_sources(
    scores: DataFrame, sources: DataFrame, max_examples: int = 5
) -> DataFrame:
    """Count entries per family with and without a match in the source dimension, with example unmapped names."""
    known_sources = (
        sources.select("source_name").distinct().selectExpr("*", "true AS known")
    )
    source_counts = (
        scores.groupBy("family", "source_name")
        .count()
        .join(known_sources, "source_name", "left")
    )
    source_counts = stage(
        source_counts.selectExpr(
            "family", "source_name", "count AS facts", "known IS NULL AS unmapped"
        )
    )
    totals = source_counts.groupBy("family").agg(
        *columns(
            mapped_facts="sum(if(unmapped, 0, facts))",
            unmapped_facts="sum(if(unmapped, facts, 0))",
            unmapped_sources="count_if(unmapped)",
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("family").orderBy("source_name")
    )
    examples = (
        source_counts.filter("unmapped")
        .withColumn("place", row_number)
        .filter(f"place <= {max_examples}")
    )
    examples_by_family = examples.groupBy("family").agg(
        *columns(names="sort_array(collect_list(source_name))")
    )
    return totals.join(examples_by_family, "family", "left").selectExpr(
        *totals.columns, "coalesce(names, array()) AS examples"
    )


def check_integrity(gold: Gold) -> DataFrame:
    """Count checked and failing rows for each foreign key, range, duplicate and unreferenced-row rule."""
    fact_counts = gold.facts.groupBy(
        "cve_id", "source_id", "cvss_version", "cvss_vector"
    ).agg(*columns(facts="count(*)", out_of_range=f"count_if(NOT {_SCORE_IN_RANGE})"))
    results = [
        _evaluate_rules(
            fact_counts,
            score_range=("facts", "out_of_range"),
            unknown_version=(
                "facts",
                f"if({is_in_family('cvss_version', *FAMILIES)}, 0, facts)",
            ),
            repeated_fact=("facts", "facts - 1"),
        ),
        _check_references(
            count_key_references(
                "cve_id", cves=gold.cves, facts=gold.facts, links=gold.bridge
            ),
            fact_without_cve=("facts", "cves"),
            link_without_cve=("links", "cves"),
            cve_without_fact=("cves", "facts"),
            cve_without_product=("cves", "links"),
        ),
        _check_references(
            count_key_references("source_id", sources=gold.sources, facts=gold.facts),
            fact_without_source=("facts", "sources"),
        ),
        _check_references(
            count_key_references(
                "product_id", products=gold.products, links=gold.bridge
            ),
            link_without_product=("links", "products"),
            unused_product=("products", "links"),
        ),
        _check_references(
            count_key_references(
                "vendor_id", vendors=gold.vendors, products=gold.products
            ),
            product_without_vendor=("products", "vendors"),
        ),
    ]
    return reduce(DataFrame.union, results)


def check_all_rules(gold: Gold) -> DataFrame:
    """Return the union of the `check_key_constraints` and `check_integrity` results."""
    return check_key_constraints(gold).unionByName(
        check_integrity(gold), allowMissingColumns=True
    )


def check_key_constraints(gold: Gold) -> DataFrame:
    """Count checked and failing rows for each unique, non-null and length constraint in gold.

    A key containing a null fails the non-null check, not the uniqueness check.
    """
    results = []
    for spec, (unique_keys, required_cols, max_lengths) in KEY_CONSTRAINTS.items():
        table = gold.read(spec)
        row_rules = {
            f"null_{name}": ("1", f"int({name} IS NULL)") for name in required_cols
        } | {
            f"long_{name}": ("1", f"int(length({name}) > {limit})")
            for name, limit in max_lengths.items()
        }
        checks = [_evaluate_rules(table, **row_rules)]
        for key in unique_keys:
            duplicate_count = f"if({' IS NULL OR '.join(key)} IS NULL, 0, count - 1)"
            checks.append(
                _evaluate_rules(
                    table.groupBy(*key).count(),
                    **{f"repeated_{'_'.join(key)}": ("count", duplicate_count)},
                )
            )
        results += [
            check.selectExpr(f"'{spec.name}' AS table_name", "*") for check in checks
        ]
    return reduce(DataFrame.union, results)


def reconcile_layers(**layers: DataFrame) -> DataFrame:
    """Count the CVE ids present in each combination of the given layers."""
    id_counts = count_key_references("cve_id", **layers).filter("cve_id IS NOT NULL")
    presence_flags = id_counts.selectExpr(
        "cve_id", *(f"{name} > 0 AS {name}" for name in layers)
    )
    return presence_flags.groupBy(*layers).agg(
        *columns(cve_count="count(*)", first_cve_id="min(cve_id)")
    )


def row_counts(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return `layer`, `table_name` and `row_count` for each table."""
    counts = (
        table.selectExpr(
            *alias_expressions(
                layer=f"'{spec.layer}'",
                table_name=f"'{spec.name}'",
                row_count="count(*)",
            )
        )
        for spec, table in tables.items()
    )
    return reduce(DataFrame.union, counts)


def cve_coverage(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count rows and distinct CVEs per table. The CVE count is null for tables without `cve_id`."""
    counts = (
        table.selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            f"{'count(DISTINCT cve_id)' if 'cve_id' in spec.types else 'bigint(NULL)'} AS cve_count",
        )
        for spec, table in tables.items()
    )
    return reduce(DataFrame.union, counts)


def cve_summary(gold: Gold) -> DataFrame:
    """Return each CVE's title, last modified date, fact and bridge row counts, and maximum CVSS score."""
    fact_stats = gold.facts.groupBy("cve_id").agg(
        *columns(facts="count(*)", max_cvss_score="max(cvss_score)")
    )
    bridge_counts = gold.bridge.groupBy("cve_id").agg(*columns(links="count(*)"))
    cves = gold.cves.join(fact_stats, "cve_id", "left").join(
        bridge_counts, "cve_id", "left"
    )
    count_exprs = alias_expressions(
        fact_count="nvl(facts, 0)", bridge_count="nvl(links, 0)"
    )
    return cves.selectExpr(
        "cve_id", "title", "last_modified", *count_exprs, "max_cvss_score"
    )


def _find_violations(entries: DataFrame, **rules: str) -> DataFrame:
    violation_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    exploded_df = entries.selectExpr(
        "cve_id", f"explode(array({violation_exprs})) AS rule_name", "entry_position"
    )
    return exploded_df.filter("rule_name IS NOT NULL")


def count_key_references(key: str, **tables: DataFrame) -> DataFrame:
    """Count the rows in each table per value of `key`. Aggregating instead of joining avoids skew."""
    tagged_dfs = (
        table.selectExpr(key, f"{index} AS origin")
        for index, table in enumerate(tables.values())
    )
    count_exprs = {
        name: f"count_if(origin = {index})" for index, name in enumerate(tables)
    }
    return reduce(DataFrame.union, tagged_dfs).groupBy(key).agg(*columns(**count_exprs))


def _check_references(counts: DataFrame, **rules: tuple[str, str]) -> DataFrame:
    """Evaluate rules on `count_key_references` output. Rows fail if their key is null or absent from the target table."""
    key = counts.columns[0]
    orphan_rules = {
        rule: (source, f"if({target} = 0 OR {key} IS NULL, {source}, 0)")
        for rule, (source, target) in rules.items()
    }
    return _evaluate_rules(counts, **orphan_rules)


def _evaluate_rules(df: DataFrame, **rules: tuple[str, str]) -> DataFrame:
    """Return one row per rule, summing its (checked, failing) row count expressions over `df`."""
    rule_structs = ", ".join(
        f"named_struct('rule_name', '{rule}', 'checked_rows', coalesce(sum({checked}), 0), "
        f"'failing_rows', coalesce(sum({failing}), 0))"
        for rule, (checked, failing) in rules.items()
    )
    return df.selectExpr(f"array({rule_structs}) AS rules").selectExpr("inline(rules)")
