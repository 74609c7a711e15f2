"""Parse timestamps and prices from shop exports. Malformed input yields null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, substring, trim, when

MONEY = "decimal(38,9)"
PRICE_LIMIT = 1e15

_HOURS_MINUTES_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[T ]{_HOURS_MINUTES_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOURS_MINUTES_PATTERN})?)?\z"
)
_PLAIN_PRICE_PATTERN = r"\A-?\d{1,15}(?:\.\d{1,9})?\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or timestamp, with optional fractional seconds and offset, to a UTC ``timestamp_ntz``.

    Spark's cast also accepts values such as ``2024`` or ``now``, so the format is validated first.
    The offset is applied manually so the result does not depend on the session time zone.
    """
    text = trim(text)
    length = octet_length(text)
    has_offset = when(
        length > len("yyyy-MM-ddTHH:mm:ssZ"), substring(text, -6, 1).isin("+", "-")
    )
    offset = substring(text, -6, 6).cast("interval hour to minute")
    utc_ts = substring(text, 1, length - 6).try_cast("timestamp_ntz") - offset
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        when(has_offset, utc_ts).otherwise(text.try_cast("timestamp_ntz")),
    )


def parse_price(text: Column) -> Column:
    """Parse a number with optional sign and exponent to nine decimal places. Its magnitude must be below 1e15."""
    text = trim(text)
    price = text.try_cast(MONEY)
    # Check the magnitude as a double first, because casting 1e-999999999 to decimal would hang.
    magnitude = F.abs(text.try_cast("double"))
    just_below_limit = (magnitude == PRICE_LIMIT) & text.rlike(r"\A[+-]?[0.]*9")
    return (
        when(text.rlike(_PLAIN_PRICE_PATTERN), price)
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude < 1e-10, lit(0).cast(MONEY))
        .when((magnitude < PRICE_LIMIT) | just_below_limit, price)
    )
