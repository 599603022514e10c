"""Numeric parsing and clipping. Missing values are always null; NaN and infinities are converted to null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.sql import ColumnOrName, to_column

# Optional sign, digits with an optional decimal point, optional exponent, and surrounding spaces.
# A plain cast would also accept "1d", "0x1p3", "NaN" and "Infinity".
NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = to_column(value)
    return F.when(F.abs(value.cast("double")) < math.inf, value)


def finite_or_null_sql(value: str) -> str:
    """Return the SQL equivalent of ``finite_or_null``."""
    return f"IF(abs(double({value})) < double('inf'), {value}, NULL)"


def parse_double_sql(text: str) -> str:
    """Return SQL that parses a string as a double, yielding null for invalid input and infinity on overflow."""
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}', double({text}), NULL)"


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = to_column(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def to_integer_label(value: ColumnOrName) -> Column:
    """Truncate an externally supplied label toward zero, filling missing values with 0."""
    value = to_column(value)
    return F.coalesce(value - value % 1, F.lit(0.0))
