"""Skew handling for joins and shuffles where one key may hold or produce a large share of the rows.

A key is *hot* if it would fill half a shuffle partition. There are thus at most twice as many hot keys
as partitions, which bounds both the data collected to the driver and the broadcast salt table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil, prod

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cvelake.functions.sql import columns
from cvelake.operators.sizing import is_broadcastable, shuffle_partitions

SALTS_PER_PARTITION = 16
SKETCH_GROUPS = 32

_SALT_COLUMN = "_salt"
# Maximum number of items that Spark's `approx_top_k` sketch can track.
_MAX_SKETCH_SIZE = 1_000_000


@dataclass(frozen=True)
class KeySkew:
    """Distribution of `key` in `table`, profiled at most once and only if the table is large.

    The methods take a `df` derived from the table. `spread_by` names a column that varies within
    a key; it is hashed to compute the salt, so salting is deterministic across task retries.
    """

    table: DataFrame
    key: str
    spread_by: str

    @cached_property
    def is_large(self) -> bool:
        return not is_broadcastable(self.table)

    @cached_property
    def hot(self) -> dict[str | int | None, float]:
        """Mapping of each hot key to its fraction of the rows.

        Each task sketches its frequent keys, and the sketches are merged into `SKETCH_GROUPS` top-k lists.
        The fractions are approximate; estimation errors affect partitioning but never the result.
        """
        if not self.is_large:
            return {}
        num_partitions = shuffle_partitions(self.table)
        sketch_size = min(16 * num_partitions, _MAX_SKETCH_SIZE)
        keys_df = self.table.select(self.key).coalesce(num_partitions)
        sketches = keys_df.groupBy(
            *columns(sketch=f"spark_partition_id() % {SKETCH_GROUPS}")
        ).agg(
            *columns(
                rows="count(*)",
                frequent=f"approx_top_k({self.key}, {min(4 * num_partitions, sketch_size)}, {sketch_size})",
            )
        )
        top_k_df = sketches.coalesce(1).selectExpr(
            "sum(rows) OVER () AS rows", "frequent"
        )
        key_shares = (
            top_k_df.selectExpr("rows", "inline(frequent)")
            .groupBy("item")
            .agg(*columns(share="sum(count / rows)"))
        )
        return dict(
            key_shares.filter(F.col("share") * 2 * num_partitions >= 1).collect()
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition by key once for all downstream aggregations and joins, if the table is large and not skewed.

        Otherwise `df` is returned unchanged, and each of those steps aggregates before it shuffles.
        """
        return df.repartition(self.key) if self.is_large and not self.hot else df

    def join(
        self,
        df: DataFrame,
        other: DataFrame,
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join `df` to `other` on the key, salting hot keys across tasks unless `other` is broadcast.

        `other` should have few rows per key, since its hot-key rows are replicated once per salt.
        `how` must be inner, left, left_semi or left_anti.
        """
        if not self.is_large or is_broadcastable(other) or not self.hot:
            return df.join(other, self.key, how)
        total_salts = SALTS_PER_PARTITION * shuffle_partitions(df)
        grids = _SaltGrids(
            self.key,
            {key: [ceil(share * total_salts)] for key, share in self.hot.items()},
        )
        return (
            grids.split(df, 0, spread_by or self.spread_by)
            .join(grids.repeat(other), grids.on, how)
            .drop(_SALT_COLUMN)
        )


def salted_join(
    skewed_df: DataFrame, other: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join `skewed_df` to `other` with a one-off `KeySkew.join`."""
    return KeySkew(skewed_df, key, spread_by).join(skewed_df, other, how)


def salted_multiway_join(
    key: str,
    sides: Mapping[str, DataFrame],
    parents: DataFrame | None = None,
    ways: Mapping | None = None,
) -> DataFrame:
    """Join DataFrames that may all have many rows per key. `sides` maps the columns to salt by to each DataFrame.

    The join is inner, unless `parents` (one row per key) is given, in which case each side is left-joined to it.
    Hot keys are detected by output row count, however small the inputs are. If the sides are expensive
    or joined more than once, pass the `plan_salt_grids` result for their source rows as `ways`.
    With `parents`, each side must then have a row for every key in its source rows.
    """
    if ways is None:
        ways = plan_salt_grids(
            key, list(sides.values()), least_rows=int(parents is not None)
        )
    grids = _SaltGrids(key, ways)
    parent_dfs, how = ([], "inner") if parents is None else ([parents], "left")
    if not grids.ways:
        return reduce(
            lambda acc, side: acc.join(side, key, how), [*parent_dfs, *sides.values()]
        )
    marker_cols = [f"_has_side_{axis}" for axis in range(len(sides))]
    salted_dfs = [
        grids.split(side, axis, spread_by).withColumn(marker_cols[axis], F.lit(True))
        for axis, (spread_by, side) in enumerate(sides.items())
    ]
    # Set the partition count explicitly; AQE sees only the small join input and would coalesce the partitions.
    num_partitions = shuffle_partitions(salted_dfs[0])
    partitioned_dfs = (
        df.repartition(num_partitions, *grids.on)
        for df in [*(grids.repeat(p, "_ways") for p in parent_dfs), *salted_dfs]
    )
    joined_df = reduce(lambda acc, side: acc.join(side, grids.on, how), partitioned_dfs)
    if parent_dfs:
        # A split side always has rows under some salt, so an empty salt doesn't mean that the key is unmatched.
        joined_df = joined_df.filter(
            " AND ".join(
                f"({marker} OR nvl(_ways[{axis}], 1) = 1)"
                for axis, marker in enumerate(marker_cols)
            )
        )
    return joined_df.drop(_SALT_COLUMN, "_ways", *marker_cols)


@dataclass(frozen=True)
class _SaltGrids:
    """Salt grid for each hot key: `ways` holds the number of splits per join side, and each grid cell is one salt."""

    key: str
    ways: Mapping[str | int | None, Sequence[int]]

    @property
    def on(self) -> list[str]:
        return [self.key, _SALT_COLUMN]

    def split(self, df: DataFrame, axis: int, spread_by: str) -> DataFrame:
        """Hash each row to one bucket along `axis` and replicate it along the other axes."""
        axis_size = f"_ways[{axis}]"
        stride = self._cells(range(axis))
        num_replicas = self._cells([other for other in self._axes if other != axis])
        bucket = f"int(pmod(xxhash64({spread_by}), {axis_size}))"
        salt = f"_copy % {stride} + {stride} * ({bucket} + {axis_size} * int(_copy div {stride}))"
        return self._copies(df, num_replicas).selectExpr(
            "* EXCEPT (_ways, _copy)", f"nvl({salt}, 0) AS {_SALT_COLUMN}"
        )

    def repeat(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return self._copies(df, self._cells(self._axes)).select(
            *df.columns, *extra_cols, F.col("_copy").alias(_SALT_COLUMN)
        )

    @property
    def _axes(self) -> range:
        return range(len(next(iter(self.ways.values()))))

    def _cells(self, axes: Sequence[int]) -> str:
        return f"({' * '.join(['1', *(f'_ways[{axis}]' for axis in axes)])})"

    def _copies(self, df: DataFrame, count_expr: str) -> DataFrame:
        grids_table = pa.table(
            {"_hot": list(self.ways), "_ways": list(self.ways.values())}
        )
        grids_df = df.sparkSession.createDataFrame(
            grids_table, f"_hot {dict(df.dtypes)[self.key]}, _ways array<int>"
        )
        joined_df = df.join(
            F.broadcast(grids_df), F.expr(f"{self.key} <=> _hot"), "left"
        )
        return joined_df.selectExpr(
            "* EXCEPT (_hot)",
            f"explode(sequence(0, nvl({count_expr}, 1) - 1)) AS _copy",
        )


def plan_salt_grids(key: str, sides: Sequence[DataFrame], least_rows: int) -> dict:
    """Size each hot key's salt grid from the product of its row counts per side. Empty sides count as `least_rows`."""
    tagged_df = reduce(
        DataFrame.union,
        (side.selectExpr(key, f"{axis} AS axis") for axis, side in enumerate(sides)),
    )
    size_exprs = [
        f"greatest(count_if(axis = {axis}), {least_rows})" for axis in range(len(sides))
    ]
    aggregates = columns(
        sizes=f"array({', '.join(size_exprs)})", output=" * ".join(["1D", *size_exprs])
    )
    num_partitions = shuffle_partitions(tagged_df)
    observation = Observation()
    key_counts = (
        tagged_df.dropna()
        .groupBy(key)
        .agg(*aggregates)
        .observe(observation, *columns(output="sum(output)"))
    )
    top_keys = [
        row
        for row in key_counts.orderBy(F.desc("output")).take(2 * num_partitions)
        if row.output > 1
    ]
    rows_per_partition = observation.get["output"] / num_partitions if top_keys else 0
    return {
        row[key]: _grid_dimensions(
            row.sizes, SALTS_PER_PARTITION * row.output / rows_per_partition
        )
        for row in top_keys
        if 2 * row.output >= rows_per_partition
    }


def _grid_dimensions(sizes: Sequence[int], target_cells: float) -> list[int]:
    """Return the split count per side. Always doubling it for the side with the largest splits minimizes replication."""
    splits = [1] * len(sizes)
    while prod(splits) < min(target_cells, prod(sizes)):
        splits[max(range(len(sizes)), key=lambda axis: sizes[axis] / splits[axis])] *= 2
    return splits
