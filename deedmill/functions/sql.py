"""Small helpers for writing Spark SQL expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def struct(*expressions: str) -> str:
    """Build a struct from the expressions. Structs sort field by field."""
    return f"struct({comma_separated(expressions)})"


def apply_to_columns(func: Callable[[str], str], columns: Iterable[str]) -> list[str]:
    """Apply ``func`` to each column, aliasing the result to the original column name."""
    return [f"{func(column)} AS {column}" for column in columns]


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for ``agg`` and other APIs that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def pushdown_barrier(**columns: str) -> str:
    """Add columns while blocking predicate pushdown, to avoid recomputing expensive expressions.

    The optimizer pushes a filter through a projection by duplicating the expression, but it stops
    at a generator, even one that yields a single row.
    """
    fields = (f"{expression} AS {name}" for name, expression in columns.items())
    return f"inline(array({struct(*fields)}))"
