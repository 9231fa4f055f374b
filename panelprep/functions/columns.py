"""Helpers for building column expressions. Names are escaped, so headers like ``Unnamed: 62`` or ``a.b`` are safe."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as a Spark SQL identifier."""
    return [quoted(name) for name in names]


def column(value: ColumnOrName) -> Column:
    """Convert a string to the column with exactly that name. Column expressions are returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return transform(array(value), func)[0]
