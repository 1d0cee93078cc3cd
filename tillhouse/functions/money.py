"""Exact sums and rounding.

Amounts are stored as doubles, whose sum depends on the order of addition and so on partitioning. Totals are
therefore computed in integer cents and only converted back to currency units at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

INTEGER_DECIMAL_TYPE = "decimal(20,0)"


def to_scaled_integer(value: Column, scale_factor: int) -> Column:
    """Scale and round `value` to an integer, as a decimal that sums exactly and has headroom against overflow."""
    # Casting through bigint avoids the string conversion in Spark's cast from double to decimal.
    return rint(value * scale_factor).try_cast("bigint").cast(INTEGER_DECIMAL_TYPE)


def to_cents(column: str) -> Column:
    """Convert an amount column to integer cents."""
    return to_scaled_integer(col(column), 100)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def cents_to_currency(amount_in_cents: Column | str) -> Column:
    """Convert cents to currency units as a double."""
    amount = (
        col(amount_in_cents) if isinstance(amount_in_cents, str) else amount_in_cents
    )
    return amount.cast("double") / 100


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if `denominator` is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 0) -> Column:
    """Divide two integers, rounding half away from zero; null unless `denominator` is positive.

    Integer division determines the last digit, so floating-point error cannot round an exact tie the wrong way.
    """
    scaled_numerator = F.abs(numerator.cast("decimal(32,0)")) * (2 * 10**digits)
    scaled_quotient = call_function(
        "div", scaled_numerator + denominator, denominator * 2
    )
    return when(
        denominator > 0, scaled_quotient * signum(numerator).cast("int") / 10**digits
    )
