"""Load a staged star schema into gold, enforcing all constraints and quarantining rejected rows."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from cvelake.functions.sql import literals
from cvelake.jobs.runs import JobResult, report_result
from cvelake.operators.parallel import side_by_side
from cvelake.operators.staging import releasing_staged, stage_table
from cvelake.plans.constraints import LOADED, PARENT_TABLES, judge
from cvelake.plans.star import build_family_facts
from cvelake.schemas import (
    DIM_CVE,
    FACTS,
    FAMILY_FACTS,
    GOLD_TABLES,
    OTHER_FACTS,
    QUARANTINE,
    STAGED_GOLD,
    STAGED_OUTCOMES,
    TableSpec,
    require_columns,
)
from cvelake.sources.warehouse import Warehouse

NO_MATCHING_ROW = "no_twin"

_STAGED_NAMES = {spec: f"staged_{spec.name}" for spec in PARENT_TABLES}


def load_staged(warehouse: Warehouse, staged_df: DataFrame) -> JobResult:
    """Overwrite gold with the staged rows that satisfy all constraints, and return every row's `outcome`.

    `staged_df` has the columns of `STAGED_GOLD`. A row whose `table_name` isn't `staged_<gold table>`
    gets the outcome `no_twin`; see `plans.constraints` for the other outcomes. Rejected rows are written in
    full to `gold_quarantine`. Nothing is published until all writes finish, and the load is idempotent.
    """
    require_columns(staged_df, "the staged star", *STAGED_GOLD.required)
    warehouse.check(*GOLD_TABLES)
    with releasing_staged(warehouse.spark):
        partition_expr = f"if(table_name IN ({literals(_STAGED_NAMES.values())}), table_name, '{NO_MATCHING_ROW}') AS twin"
        partitioned_df = stage_table(
            staged_df.selectExpr(*STAGED_GOLD.required, partition_expr),
            partition_by="twin",
        )
        staged_tables = {
            spec: partitioned_df.filter(f"twin = '{name}'")
            for spec, name in _STAGED_NAMES.items()
        }
        validated_tables = _validate_constraints(staged_tables)
        unmatched_df = partitioned_df.filter(f"twin = '{NO_MATCHING_ROW}'").selectExpr(
            "*", "twin AS outcome"
        )
        all_rows_df = reduce(
            DataFrame.unionByName, validated_tables.values(), unmatched_df
        )
        tables = _build_gold_tables(
            {
                spec: df.filter(f"outcome = '{LOADED}'")
                for spec, df in validated_tables.items()
            }
        )
        tables |= {
            QUARANTINE: all_rows_df.filter(f"outcome != '{LOADED}'"),
            STAGED_OUTCOMES: all_rows_df,
        }
        write_tasks = (
            partial(warehouse[spec].write, df, "replace") for spec, df in tables.items()
        )
        *_, outcomes = [
            written.publish() for written in side_by_side(warehouse.spark, *write_tasks)
        ]
    outcome_counts = (
        outcomes.rows.selectExpr(partition_expr, "outcome")
        .groupBy("twin", "outcome")
        .count()
        .collect()
    )
    counters = {
        NO_MATCHING_ROW if name == NO_MATCHING_ROW else f"{name}_{outcome}": count
        for name, outcome, count in sorted(outcome_counts)
    }
    return report_result("load staged gold", outcomes.rows, **counters)


def _validate_constraints(
    staged_tables: dict[TableSpec, DataFrame],
) -> dict[TableSpec, DataFrame]:
    """Add each row's `outcome`, validating tables in parallel once their parent tables are validated."""
    validated = {}
    while ready_specs := [
        spec
        for spec in staged_tables
        if spec not in validated and validated.keys() >= set(PARENT_TABLES[spec])
    ]:
        tasks = (
            partial(judge, spec, staged_tables[spec], validated) for spec in ready_specs
        )
        validated |= dict(
            zip(ready_specs, side_by_side(staged_tables[DIM_CVE].sparkSession, *tasks))
        )
    return {
        spec: df.join(validated[spec].select("row_id", "outcome"), "row_id")
        for spec, df in staged_tables.items()
    }


def _build_gold_tables(
    valid_tables: dict[TableSpec, DataFrame],
) -> dict[TableSpec, DataFrame]:
    """Return the gold tables in load order, adding `cve_year` to CVEs and splitting ratings and metrics by family."""
    tables = valid_tables | {
        spec: build_family_facts(valid_tables[FACTS], family)
        for family, spec in FAMILY_FACTS.items()
    }
    tables[DIM_CVE] = valid_tables[DIM_CVE].selectExpr(
        "*", "year(published_date) AS cve_year"
    )
    return {spec: tables[spec] for spec in GOLD_TABLES} | {
        OTHER_FACTS: valid_tables[FACTS].filter("false")
    }
