"""Generate consecutive row numbers and surrogate keys without moving a table to a single partition."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cvelake.functions.sql import columns, literals, alias_expressions
from cvelake.operators.staging import stage_table

# `monotonically_increasing_id` stores the row's position in these low bits and the partition id in the high bits.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number as `output_col`, ordered by `order_by`, which should have no ties.

    Rows are range-partitioned, sorted and staged, and each partition is offset by the row count before it.
    Staging fixes the partition boundaries, so the numbers are stable across reads of the result.
    """
    sorted_df = stage_table(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _slot")
    )
    partition_id_expr = f"int(shiftright(_slot, {_POSITION_BITS}))"
    partition_sizes = (
        dict(sorted_df.groupBy(*columns(range=partition_id_expr)).count().collect())
        if len(sorted_df.inputFiles()) > 1
        else {}
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number_expr = f"array({literals(offsets)})[{partition_id_expr}] + _slot % {1 << _POSITION_BITS}"
    return sorted_df.selectExpr(
        "* EXCEPT (_slot)", f"{row_number_expr} AS {output_col}"
    )


def top_ranked(
    df: DataFrame, order_by: Sequence[str | Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows with their rank as the first column. Only those rows move to a single partition."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def get_max_ids(id_columns: Sequence[str], *tables: DataFrame) -> dict[str, int]:
    """Return the maximum of each id column across `tables`, or 0 if it has no values. Each table is scanned once."""
    id_dfs = (
        table.select([name for name in id_columns if name in table.columns])
        for table in tables
    )
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), id_dfs)
    return (
        union_df.agg(*columns(**{name: f"nvl(max({name}), 0)" for name in id_columns}))
        .first()
        .asDict()
    )


def assign_surrogate_keys(
    members: DataFrame,
    natural_key: str,
    id_column: str,
    order_by: Sequence[str],
    existing_df: DataFrame | None = None,
    after: int = 0,
) -> DataFrame:
    """Assign a surrogate key to each dimension member and add `stored_id`, which is null for new members.

    A member that matches `existing_df` on `natural_key` reuses its minimum existing id. New members
    are numbered by `order_by`, starting at `after + 1`.
    """
    if existing_df is None:
        matched_df = members.selectExpr("*", "bigint(NULL) AS stored_id")
    else:
        matched_df = members.join(
            existing_df.groupBy(natural_key).agg(
                *columns(stored_id=f"min({id_column})")
            ),
            natural_key,
            "left",
        )
    numbered_df = with_row_number(
        matched_df, [F.asc_nulls_first("stored_id"), *order_by], "_number"
    )
    return numbered_df.selectExpr(
        "* EXCEPT (_number)",
        *alias_expressions(**{id_column: f"coalesce(stored_id, {after} + _number)"}),
    )
