"""Missing-value handling and vector operations on scaled features.

A coordinate is a column name, a SQL expression or a numeric literal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

Coordinates = Sequence[str | float]


def _coordinate_to_sql(coordinate: str | float) -> str:
    return coordinate if isinstance(coordinate, str) else f"({float(coordinate)!r}D)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs({column}) < DOUBLE('Infinity'), {column}, NULL)")


def squared_distance(left: Coordinates, right: Coordinates) -> Column:
    """Return the squared Euclidean distance between two points."""
    diffs = [
        f"({_coordinate_to_sql(a)} - {_coordinate_to_sql(b)})"
        for a, b in zip(left, right, strict=True)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def dot(left: Coordinates, right: Coordinates) -> Column:
    """Return the dot product of two vectors."""
    return expr(
        " + ".join(
            f"{_coordinate_to_sql(a)} * {_coordinate_to_sql(b)}"
            for a, b in zip(left, right, strict=True)
        )
    )


def mean_point(feature_cols: Sequence[str]) -> Column:
    """Aggregate a group's points into their centroid, as an array."""
    return expr(f"array({', '.join(f'avg({col})' for col in feature_cols)})")


def sum_of_squares(feature_cols: Sequence[str]) -> Column:
    """Sum the squared distances to the group's centroid. Return exactly 0 if all its points are identical."""
    return expr(
        " + ".join(
            f"IF(max({col}) > min({col}), count(1) * var_pop({col}), 0)"
            for col in feature_cols
        )
    )
