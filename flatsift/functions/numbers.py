"""Number parsing for scraped text, and integer arithmetic. These functions never raise on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

# ASCII digits with an optional sign, decimal point and exponent. Spark's casts alone accept more
# ("NaN", "1d", non-Latin digits) and reject the rest through slow exceptions.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_DIGITS_PATTERN = r"\A\d{1,18}\z"
_LONG_LIMIT = float(2**63)


def parse_number(text: Column) -> Column:
    """Parse `text` as a double; null if it is non-numeric or outside the bigint range."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < _LONG_LIMIT), value)


def parse_whole_number(text: Column) -> Column:
    """Parse `text` as a bigint, rounding half away from zero; null if it is non-numeric or out of range."""
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        # Exponents such as "1e-999999999" must not reach the decimal cast, which would expand them.
        .when(magnitude < 0.25, 0)
        .when(
            magnitude <= _LONG_LIMIT, text.try_cast("decimal(38,0)").try_cast("bigint")
        )
    )


def round_to_long(value: Column) -> Column:
    """Round half away from zero to a bigint. A plain cast would truncate."""
    return F.round(value).try_cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two bigints, rounding half away from zero. Exact beyond 2**53; null for a zero divisor."""
    half_divisor = divisor - integer_divide(divisor, 2)
    carry = integer_divide(dividend % divisor, half_divisor)
    return when(divisor != 0, integer_divide(dividend, divisor) + carry)


def rounded_product(value: Column, factor: Column) -> Column:
    """Multiply a bigint by a double's decimal representation, rounding half away from zero; null on overflow.

    The digits are multiplied as integers, so 100 × 24.345 gives 2435 even though the double is just below 24.345.
    """
    integer_part, fractional_part, exponent = (
        regexp_extract(factor.cast("string"), r"(-?\d+)\.(\d+)E?(-?\d*)", group)
        for group in (1, 2, 3)
    )
    unscaled_product = value.cast("decimal(19,0)") * concat(
        integer_part, fractional_part
    ).try_cast("decimal(18,0)")
    product_exponent = zeroifnull(exponent.try_cast("int")) - length(fractional_part)
    product_text = concat(
        unscaled_product.cast("string"), lit("E"), product_exponent.cast("string")
    )
    return product_text.try_cast("decimal(38,0)").try_cast("bigint")
