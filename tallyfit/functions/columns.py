"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def bind_once(col: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(col)``, evaluating ``col`` only once even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(col), lambda x: func(x))[0]


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before the date of ``time``."""
    return F.trunc(as_column(time).cast("date"), "week")
