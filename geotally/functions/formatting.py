"""Number formatting for the plain-text point and centre files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal pattern of the point writer: at least one integer digit, exactly two
# decimals, '.' separator, no grouping, '-' for negatives.
TWO_DECIMALS = "#0.00"


def two_decimals(c: Column) -> Column:
    """Render a double with the pattern '#0.00'.

    Spark's format_number with a pattern uses java.text.DecimalFormat in the
    US locale, which rounds half to even on the exact binary value: 0.125 gives
    '0.12', 13.404999732971191 gives '13.40' and -0.001 gives '-0.00'.
    """
    return F.call_function("format_number", c.cast("double"), F.lit(TWO_DECIMALS))
