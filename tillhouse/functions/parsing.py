"""Parse numbers and timestamps from strings. Surrounding whitespace is ignored and invalid input becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, mask, when

# Spark's casts alone would also accept 'NaN', '12d', a bare year, or a time of day (using today's date), and they
# reject input by raising and catching an exception, which is far slower than a failed regex match. Regex matching
# also has a cost, so the common amount and timestamp formats take a fast path that skips it.
INTEGER_PATTERN = r"^\s*[+-]?\d++\s*\z"
AMOUNT_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
TIMESTAMP_PATTERN = r"^\s*\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\s*\z"


def read_amount(text: Column) -> Column:
    """Parse an optionally signed number in decimal or scientific notation as a double."""
    is_common_format = btrim(text, lit("0123456789.")) == ""
    return when(is_common_format | text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def read_whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer within the range of `data_type`; decimals such as '3.0' become null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def read_time(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date with optional time, fractional seconds and zone offset (UTC by default)."""
    is_common_format = mask(text) == "nnnn-nn-nn nn:nn:nn"
    return when(
        is_common_format | text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp")
    )
