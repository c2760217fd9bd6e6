"""Column expressions for ratios, monetary aggregates and parsing numeric strings.

Ratios are rounded to two decimals, with ties away from zero (HALF_UP). Each uses a single division
of whole numbers, so intermediate floating-point error cannot round a tie like 1.005 the wrong way.
"""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rint, try_divide, try_sum, when

MONEY_TYPE = "decimal(38, 18)"
DECIMAL_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` rounded to two decimals, or null on division by zero."""
    return F.round(try_divide(_to_double(numerator), _to_double(denominator)), 2)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator` rounded to two decimals, or null on division by zero."""
    return ratio(_to_double(numerator) * 100, denominator)


def exact_sum(amount: Column | str, decimals: int = 18) -> Column:
    """Sum amounts using exact decimal arithmetic, then round and cast to double.

    Amounts or sums of 10^20 or more overflow `MONEY_TYPE`. These fall back to a sum of doubles,
    since the double result cannot represent cents at that magnitude anyway.
    """
    rounded = F.round(_decimal_sum(amount), decimals)
    return coalesce(rounded.cast("double"), F.sum(_to_double(amount)))


def exact_mean(amount: Column | str) -> Column:
    """Average the non-null amounts using decimal arithmetic, rounded to two decimals."""
    return _divide_with_fallback(
        _decimal_sum(amount), F.sum(_to_double(amount)), F.count(amount)
    )


def divide_amount(amount: Column | str, count: Column | str) -> Column:
    """Divide a decimal amount by a count and round to two decimals; null if the count is zero."""
    return _divide_with_fallback(_to_decimal(amount), _to_double(amount), count)


def _to_decimal(amount: Column | str) -> Column:
    """Cast an amount to its printed decimal value at scale 18; null if it is 10^20 or more."""
    return _to_double(amount).try_cast(MONEY_TYPE)


def _decimal_sum(amount: Column | str) -> Column:
    """Sum amounts as decimals, returning null if any amount or the sum overflows."""
    return when(F.max(F.abs(_to_double(amount))) < 1e20, try_sum(_to_decimal(amount)))


def _divide_with_fallback(
    decimal_amount: Column, fallback_amount: Column, count: Column | str
) -> Column:
    rounded = F.round(try_divide(decimal_amount, count), 2)
    return coalesce(rounded.cast("double"), ratio(fallback_amount, count))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the sum of the named columns, each multiplied by its weight."""
    return reduce(add, (col(name) * weight for name, weight in weights.items()))


def number_from_text(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null for invalid input."""
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def whole_number_from_text(text: Column) -> Column:
    """Parse a string as a 32-bit integer; null if it is invalid, fractional or out of range."""
    number = number_from_text(text)
    return when(number == rint(number), number.try_cast("int"))
