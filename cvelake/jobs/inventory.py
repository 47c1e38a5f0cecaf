"""Validate that tables exist and report their sizes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cvelake.operators.parallel import side_by_side
from cvelake.plans.audit import row_counts
from cvelake.schemas import TableSpec
from cvelake.sources.snapshot import Snapshot
from cvelake.sources.warehouse import Warehouse, validate_schemas


def build_table_inventory(
    store: Snapshot | Warehouse, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return each table's row and column counts. Raises `SchemaError` listing every missing table and column."""
    columns_by_table = dict(
        zip(
            specs,
            side_by_side(
                store.spark, *(partial(store.stored_columns, spec) for spec in specs)
            ),
        )
    )
    validate_schemas(columns_by_table)
    column_count_branches = " ".join(
        f"WHEN '{spec.name}' THEN {len(names)}"
        for spec, names in columns_by_table.items()
    )
    counts = row_counts({spec: store.read(spec) for spec in specs})
    return counts.selectExpr(
        "*", f"CASE table_name {column_count_branches} END AS column_count"
    )
