"""Lenient parsers for string columns. Invalid values become null instead of failing the job.

All timestamps are `timestamp_ntz`, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_substr,
    substring,
    when,
)

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?(?=(?:Z|\+\d\d:\d\d)?\z)"
_DAY_FIRST_DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"
_NUMBER_PATTERN = r"^-?\d+(?:\.\d+)?\z"
_INTEGER_PATTERN = r"^-?\d+\z"

_TRUE_VALUES = ("true", "t", "yes", "y", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "0")

_MAX_EPOCH_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def null_to_false(condition: Column | str) -> Column:
    """Replace null with false."""
    return coalesce(condition, lit(False))


def is_non_empty(text: Column | str) -> Column:
    """Return a filter predicate that matches non-null, non-empty strings."""
    return as_column(text) != ""


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date with an optional time as a timestamp. A trailing `Z` or `+hh:mm` is dropped, not applied."""
    return regexp_substr(text, lit(_TIMESTAMP_PATTERN)).try_cast("timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    """Parse a date from any format that `parse_time` accepts."""
    return parse_time(text).cast("date")


def parse_day_first_date(text: Column | str) -> Column:
    """Parse a date in strict `dd/MM/yyyy` format."""
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    return when(
        as_column(text).rlike(_DAY_FIRST_DATE_PATTERN), iso_date.try_cast("date")
    )


def parse_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse a number with an optional minus sign and decimal point. Values that overflow `data_type` become null."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def parse_whole_number(text: Column | str, data_type: str = "int") -> Column:
    """Parse an integer with an optional minus sign. Values that overflow `data_type` become null."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_whole_number_or_zero(text: Column | str) -> Column:
    """Parse an integer like `parse_whole_number`, for sources where a null or empty value means 0."""
    return when(is_non_empty(text), parse_whole_number(text)).otherwise(0)


def parse_flag(text: Column | str) -> Column:
    """Parse common boolean strings, ignoring case."""
    lowercased = lower(text)
    return when(lowercased.isin(*_TRUE_VALUES), True).when(
        lowercased.isin(*_FALSE_VALUES), False
    )


def parse_as(text: Column | str, data_type: str) -> Column:
    """Parse a string as the given DDL type by dispatching to the matching parser."""
    match data_type:
        case "string":
            return as_column(text)
        case "boolean":
            return parse_flag(text)
        case "date" | "timestamp_ntz":
            return parse_time(text).cast(data_type)
        case "tinyint" | "smallint" | "int" | "bigint":
            return parse_whole_number(text, data_type)
        case _:
            return parse_number(text, data_type)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC timestamp. Sources use 0 for missing, so only positive values are converted."""
    seconds = as_column(seconds)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return when(
        seconds.between(1, _MAX_EPOCH_SECONDS), epoch + seconds.cast("interval second")
    )
