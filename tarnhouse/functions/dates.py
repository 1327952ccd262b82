"""Column expressions for dates and calendar attributes."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_add,
    date_part,
    date_sub,
    dayofmonth,
    dayofweek,
    floor,
    format_string,
    lit,
    make_date,
    next_day,
    pmod,
    weekofyear,
    when,
)

# Sentinel `valid_to` for the current version of a record.
OPEN_END_DATE = date(9999, 12, 31)


def date_literal(day: date) -> Column:
    """Create a date literal, avoiding local time zone conversion when it is sent to the JVM."""
    return lit(day.isoformat()).cast("date")


def is_date_in(day: str, dates: Iterable[date]) -> Column:
    """Check whether a date column is in `dates`, using a predicate that prunes partitions and Parquet row groups."""
    return col(day).isin([date_literal(value) for value in dates])


def get_month_starts(dates: Iterable[date]) -> list[date]:
    """Return the distinct month start dates for the given dates, in ascending order."""
    return sorted({day.replace(day=1) for day in dates})


def date_key(day: Column | str) -> Column:
    """Return the date dimension key, an integer in yyyyMMdd format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def year_month_columns(day: Column | str) -> list[Column]:
    """Derive `year` and `month` columns from a date."""
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def iso_week_label(day: Column | str) -> Column:
    """Return the ISO week-based year and week, such as '2025-01' for 30 December 2024."""
    return format_string("%d-%02d", date_part(lit("YEAROFWEEK"), day), weekofyear(day))


def season(day: Column | str) -> Column:
    """Return the meteorological season in the northern hemisphere."""
    month = F.month(day)
    return (
        when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .when(month.between(9, 11), "Autumn")
        .when(month.isNotNull(), "Winter")
    )


def fiscal_year_label(day: Column | str) -> Column:
    """Return the label of the April-to-March fiscal year, such as 'FY2026-27'."""
    start_year = F.year(add_months(day, -3))
    return concat(lit("FY"), start_year, format_string("-%02d", (start_year + 1) % 100))


def easter_sunday(year: Column) -> Column:
    """Compute the date of Gregorian Easter using Lichtenberg's form of Gauss's algorithm."""
    century = floor(year / 100)
    metonic_index = year % 19
    solar_correction = floor((3 * century + 3) / 4)
    moon_offset = pmod(
        19 * metonic_index + 15 + solar_correction - floor((8 * century + 13) / 25), 30
    )
    full_moon = date_add(make_date(year, lit(3), lit(21)), moon_offset.cast("int"))
    full_moon = date_sub(
        full_moon, floor((moon_offset + floor(metonic_index / 11)) / 29).cast("int")
    )
    return next_day(full_moon, "Sunday")
