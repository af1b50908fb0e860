"""Helpers for building small DataFrames and comparing results."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillmark.frames import create_small_df
from tillmark.names import FEATURES, MEMBER_KEY


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _row_sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        round(value, 6)
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data,
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the columns and rows DuckDB returns for `sql` over the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        expected = conn.sql(sql)
        assert (
            df.columns == expected.columns
        ), f"{df.columns} instead of {expected.columns}"
        assert_same_rows(df, expected.fetchall())


def to_pandas_by_member(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by member key."""
    return df.toArrow().to_pandas().sort_values(MEMBER_KEY, ignore_index=True)


def feature_matrix(members_df: DataFrame) -> np.ndarray:
    """Return the four feature columns as a NumPy array, with rows sorted by member key."""
    return to_pandas_by_member(members_df)[list(FEATURES)].to_numpy(dtype=float)


def make_members_df(
    spark: SparkSession, points: Iterable[Sequence[float]], partitions: int = 3
) -> DataFrame:
    """Build a members DataFrame from feature vectors, with member keys numbered from 0."""
    rows = [
        (member_number, *map(float, point))
        for member_number, point in enumerate(points)
    ]
    schema = ", ".join(
        [f"{MEMBER_KEY} bigint", *(f"{feature} double" for feature in FEATURES)]
    )
    return create_small_df(spark, rows, schema).repartition(partitions, MEMBER_KEY)


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
