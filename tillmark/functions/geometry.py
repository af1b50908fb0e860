"""SQL builders for linear algebra with constant model parameters. The expressions compile to plain arithmetic."""

from collections.abc import Sequence

import numpy as np

from tillmark.functions.literals import number


def offsets(point: Sequence[str], centroid: Sequence[float]) -> list[str]:
    """Build SQL expressions for the element-wise difference between a point and a centroid."""
    return [
        f"({coord} - {number(centroid_coord)})"
        for coord, centroid_coord in zip(point, centroid, strict=True)
    ]


def dot(point: Sequence[str], vector: Sequence[float]) -> str:
    """Build SQL for the dot product of a point and a constant vector."""
    terms = [
        f"{coord} * {number(coefficient)}"
        for coord, coefficient in zip(point, vector, strict=True)
        if coefficient
    ]
    return f"({' + '.join(terms) or number(0)})"


def squared_norm(point: Sequence[str]) -> str:
    """Build SQL for the squared Euclidean norm of a point."""
    return f"({' + '.join(f'pow({coord}, 2D)' for coord in point)})"


def squared_mahalanobis(
    point: Sequence[str], centroid: Sequence[float], whitening: np.ndarray
) -> str:
    """Build SQL for the squared Mahalanobis distance from a point to a centroid, using the `whitening` matrix."""
    centred = offsets(point, centroid)
    return squared_norm([dot(centred, row) for row in whitening])
