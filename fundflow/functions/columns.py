"""Column helpers shared by the other expression modules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
