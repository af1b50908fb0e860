"""Column expressions that run in the JVM and support both batch and streaming DataFrames."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column
