"""Deduplicate rows by key and filter out keys that are already stored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cvelake.functions.sql import columns
from cvelake.operators.sizing import is_broadcastable
from cvelake.operators.skew import salted_join
from cvelake.operators.staging import stage_table


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the `order_by` expressions.

    Partial aggregation deduplicates within each task before the shuffle, so a hot key costs
    no more than any other.
    """
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` expressions."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`."""
    return df.join(get_existing_keys(existing_df, df, keys), list(keys), "left_anti")


def first_new_row_per_key(
    df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Combine `filter_new_rows` and `first_per_key`, optimized for wide rows.

    Rows are selected using only the key and sort columns, so only those rows and their ties are sorted at full width.
    """
    sort_key = f"struct({', '.join(order_by)})"
    min_sort_keys = stage_table(
        filter_new_rows(
            df.groupBy(key).agg(*columns(_first=f"min({sort_key})")), existing_df, [key]
        )
    )
    return first_per_key(
        salted_join(df, min_sort_keys, key, sort_key)
        .filter(f"{sort_key} = _first")
        .drop("_first"),
        [key],
        order_by,
    )


def get_existing_keys(
    existing_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of `existing_df` for an anti join with `df`.

    An anti join can't broadcast its left side, so a large table is first semi-joined to the keys of
    `df`. A small load then scans the existing keys instead of shuffling all of them.
    """
    existing_keys = existing_df.select(*keys)
    return (
        existing_keys
        if is_broadcastable(existing_keys)
        else existing_keys.join(df.select(*keys), list(keys), "left_semi")
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    deduped_df = df.groupBy(*keys).agg(
        *columns(
            winner=f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)}))"
        )
    )
    return deduped_df.selectExpr(*keys, "winner.*")
