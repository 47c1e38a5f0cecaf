"""Add expensive columns so that they are evaluated only once."""

from pyspark.sql import DataFrame

from cvelake.functions.dates import extract_date_parts, timestamp_from_parts
from cvelake.functions.sql import alias_expressions


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Replace columns in place and append new ones, like `withColumns` but with SQL expression strings."""
    projection = {name: name for name in df.columns} | expressions
    return df.selectExpr(
        *(
            name if sql == name else f"{sql} AS {name}"
            for name, sql in projection.items()
        )
    )


def evaluate_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so that downstream filters don't recompute them.

    The optimizer pushes a filter below a projection by inlining the projected expression once per
    reference. It never pushes a filter on a generator's output, so a single-row generator is the barrier.
    """
    col_names = ", ".join(expressions)
    return with_columns(df, **expressions).selectExpr(
        f"* EXCEPT ({col_names})", f"inline(array(struct({col_names})))"
    )


def with_timestamps(df: DataFrame, **date_exprs: str) -> DataFrame:
    """Add a timestamp column for each date string expression, null where parsing fails."""
    date_parts = {
        f"_{name}_parts": extract_date_parts(expr) for name, expr in date_exprs.items()
    }
    timestamps = {name: timestamp_from_parts(f"_{name}_parts") for name in date_exprs}
    return evaluate_once(
        df.selectExpr("*", *alias_expressions(**date_parts)), **timestamps
    ).drop(*date_parts)


def with_global_aggregate(
    df: DataFrame, output_col: str, agg_expr: str, over: DataFrame | None = None
) -> DataFrame:
    """Add an aggregate of all rows in `over` (default: `df`) as a scalar subquery."""
    source_df = df if over is None else over
    return df.withColumn(output_col, source_df.selectExpr(agg_expr).scalar())
