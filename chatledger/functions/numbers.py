"""Strict numeric parsing and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, regexp_extract_all, rint, signum, when

# A plain cast would also accept "NaN", "Infinity", "1.0f" and hexadecimal notation.
_DECIMAL_PATTERN = (
    r"(?U)\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)

# At or above this magnitude, adjacent doubles are more than 0.001 apart.
_THOUSANDTHS_PRECISION_LIMIT = 2.0**43


def decimal_number(text: Column) -> Column:
    """Parse a decimal (optional sign, exponent and whitespace) as a double; null if invalid."""
    return get(regexp_extract_all(text, lit(_DECIMAL_PATTERN), 1), 0).cast("double")


def round_thousandths(value: Column) -> Column:
    """Round the exact binary value of a double half-even to three decimal places.

    `round` and `bround` use the shortest decimal representation, so they treat 0.0055 as a tie even
    though the double is slightly smaller. This recovers the floating-point error of `value * 1000`
    by splitting `value` into high and low parts with exact products. The sign of that error breaks
    apparent ties.
    """
    scaled = value * 1000
    high = value.cast("float").cast("double")
    error = (high * 1000 - scaled) + (value - high) * 1000
    is_apparent_tie = F.abs(scaled - rint(scaled)) == 0.5
    correction = when(is_apparent_tie, signum(error) / 2).otherwise(0.0)
    # Tiny negative values round to -0.0; adding zero normalizes that to 0.0.
    rounded = rint(scaled + correction) / 1000 + 0.0
    return when(F.abs(value) < _THOUSANDTHS_PRECISION_LIMIT, rounded).otherwise(value)
