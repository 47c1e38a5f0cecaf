"""Per-segment vector statistics, and k-means clustering of vectors into cells by those statistics."""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cvelake.functions.sql import columns
from cvelake.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# Segment lengths, from coarse to fine. Clustering uses the middle one.
SEGMENT_LENGTHS = (32, 8, 4)
# Allows for floating-point error in the bounds, relative to the product of the two vectors' norms.
TOLERANCE = 1e-9
# Limits the number of centroids and bounding boxes sent to every task.
MAX_CELLS = 1024

# The centroids only affect partitioning, so a small sample and a few k-means iterations are enough.
_SAMPLES_PER_CELL = 32
_NUM_ITERATIONS = 8


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to a whole number of segments."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros(
        (len(vectors), ceil(width / SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]), np.int64
    )
    matrix[
        offsets_to_row_indices(offsets),
        concat_ranges(np.zeros(len(vectors), np.int64), np.diff(offsets)),
    ] = values
    return matrix


def statistics(matrix: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each row's segment means and standard deviations, scaled by `sqrt(segment_length)`.

    The scaling preserves each vector's norm, so the inner product of two vectors' statistics
    is an upper bound on their score.
    """
    segments = matrix.reshape(
        len(matrix), matrix.shape[1] // segment_length, segment_length
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(
        segment_length
    )


@dataclass(frozen=True)
class Cells:
    """The cell centroids (`centres`) for vectors of up to `width` components."""

    width: int
    centres: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, width: int, n_cells: int) -> "Cells":
        """Fit up to `n_cells` centroids with k-means, sampling by `vec_id` hash. `vectors` must not be empty."""
        n_cells = min(n_cells, MAX_CELLS)
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(_SAMPLES_PER_CELL * n_cells)
            .select("vector")
            .toArrow()
        )
        points = _clustering_features(sample["vector"].combine_chunks(), width)
        cells = cls(width, points[:n_cells].copy())
        for _ in range(_NUM_ITERATIONS):
            assignments = cells._nearest(points)
            for cell in np.unique(assignments):
                cells.centres[cell] = points[assignments == cell].mean(axis=0)
        return cells

    def place(self, vectors: DataFrame) -> DataFrame:
        """Return `vec_id`, `vector`, the nearest `cell` and `point` (the statistics followed by the norm)."""

        @F.arrow_udf("struct<cell int, point array<double>>")
        def assign_cell(vector_batch: pa.Array) -> pa.Array:
            points = _clustering_features(vector_batch, self.width)
            with_norms = np.column_stack([points, np.linalg.norm(points, axis=1)])
            point_array = to_list_array(
                with_norms.ravel(), np.arange(len(points) + 1) * with_norms.shape[1]
            )
            return pa.StructArray.from_arrays(
                [self._nearest(points).astype(np.int32), point_array], ["cell", "point"]
            )

        return vectors.select(
            "vec_id", "vector", assign_cell("vector").alias("place")
        ).select("vec_id", "vector", "place.*")

    def within_reach(
        self, assigned: DataFrame, vector_col: str, min_score_col: str
    ) -> Column:
        """Return the cells in which an `assigned` vector could score at least `min_score_col` against `vector_col`.

        The bounding box of a cell's statistics and its largest norm each give an upper bound for all its vectors.
        """
        by_cell_axis = assigned.selectExpr(
            "cell", "posexplode(point) AS (axis, value)"
        ).groupBy("cell", "axis")
        boxes = by_cell_axis.agg(
            *columns(low="min(value)", high="max(value)")
        ).toArrow()
        boxes = boxes.sort_by([("cell", "ascending"), ("axis", "ascending")])
        cell_ids = np.unique(boxes["cell"].to_numpy())
        low, high = (
            boxes[bound].to_numpy().reshape(len(cell_ids), -1).T
            for bound in ("low", "high")
        )

        @F.arrow_udf("array<int>")
        def find_probe_cells(vector_batch: pa.Array, min_scores: pa.Array) -> pa.Array:
            points = _clustering_features(vector_batch, self.width)
            norm_bounds = np.outer(np.linalg.norm(points, axis=1), high[-1])
            upper_bounds = np.minimum(
                points.clip(min=0) @ high[:-1] + points.clip(max=0) @ low[:-1],
                norm_bounds,
            )
            should_probe = (
                upper_bounds + TOLERANCE * norm_bounds >= min_scores.to_numpy()[:, None]
            )
            return to_list_array(
                cell_ids[np.nonzero(should_probe)[1]],
                lengths_to_offsets(should_probe.sum(axis=1)),
            )

        return find_probe_cells(vector_col, min_score_col)

    def _nearest(self, points: np.ndarray) -> np.ndarray:
        return np.argmax(
            2 * points @ self.centres.T - (self.centres**2).sum(axis=1), axis=1
        )


def _clustering_features(vectors: pa.Array, width: int) -> np.ndarray:
    return statistics(as_matrix(vectors, width), SEGMENT_LENGTHS[1])
