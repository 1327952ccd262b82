"""Ratios of monetary amounts and counts, with exact rounding and safe handling of division by zero."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lag, nullifzero

from tarnhouse.functions.parsing import as_column

# Wide enough for any sum of amounts or counts, with headroom for scaling by up to 10^9.
_EXACT_DECIMAL_TYPE = "decimal(26,2)"


def ratio(
    numerator: Column | str, denominator: Column | str, digits: int = 2, per: int = 1
) -> Column:
    """Return `per * numerator / denominator` as a double rounded half away from zero, or null if the denominator is 0.

    Operands are counts or amounts with up to two decimal places. The quotient is truncated to `digits + 1` places by
    integer division and then rounded. Floating-point and decimal division both round the intermediate result, which
    can cause double-rounding errors near a tie.
    """
    scale_factor = 10 ** (digits + 1)
    scaled = as_column(numerator).cast(_EXACT_DECIMAL_TYPE) * (per * scale_factor)
    truncated = call_function(
        "div", scaled, nullifzero(as_column(denominator).cast(_EXACT_DECIMAL_TYPE))
    )
    return F.round(truncated, -1) / scale_factor


def percentage(part: Column | str, total: Column | str, digits: int = 2) -> Column:
    """Return `part` as a percentage of `total`, rounded like `ratio`."""
    return ratio(part, total, digits, per=100)


def exact_mean(
    value: Column | str, digits: int = 2, over: WindowSpec | None = None
) -> Column:
    """Return the mean of the non-null values in a group or window, rounded like `ratio`."""
    total, count = F.sum(value), F.count(value)
    return (
        ratio(total.over(over), count.over(over), digits)
        if over
        else ratio(total, count, digits)
    )


def growth_percentage(value: Column | str, over: WindowSpec, digits: int = 1) -> Column:
    """Return the percentage change from the previous row in the window."""
    value = as_column(value).cast(_EXACT_DECIMAL_TYPE)
    previous = lag(value).over(over)
    return percentage(value - previous, previous, digits)
