"""Format fitted parameters as SQL literals, so a long expression takes one JVM call instead of one per term."""

from collections.abc import Iterable


def number(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def array(items: Iterable[object]) -> str:
    """Build a SQL array from SQL expressions or integers."""
    return f"array({', '.join(map(str, items))})"
