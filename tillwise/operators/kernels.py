"""NumPy kernel that runs inside Spark tasks on a bounded-size block of shuffled data."""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_frequent_cells(
    batches: Iterable[pa.RecordBatch], tile_size: int, min_count: int
) -> tuple[np.ndarray, ...]:
    """Accumulate one square tile and return the rows, columns and counts of cells that reach ``min_count``.

    Each record either increments every cell in the Cartesian product of its ``rows`` and ``columns``, or adds its
    ``count`` to a single ``cell``.
    """
    counts = np.zeros(tile_size * tile_size, dtype=np.int64)
    upper_bound = 0
    for batch in batches:
        cell_counts = batch.select(["cell", "count"]).drop_null()
        counts[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
        index_lists = batch.select(["rows", "columns"]).drop_null()
        for rows, columns in zip(
            index_lists["rows"], index_lists["columns"], strict=True
        ):
            counts[
                rows.values.to_numpy().astype(np.int64)[:, None] * tile_size
                + columns.values.to_numpy()
            ] += 1
        upper_bound += cell_counts["count"].to_numpy().max(initial=0) + len(index_lists)
    cells = (
        np.flatnonzero(counts >= min_count)
        if upper_bound >= min_count
        else np.zeros(0, dtype=np.int64)
    )
    return *np.divmod(cells, tile_size), counts[cells]
