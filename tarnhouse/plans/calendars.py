"""The two date dimensions: the warehouse's trading calendar and the lake's civil calendar."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    datediff,
    dayofmonth,
    dayofyear,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from tarnhouse.functions.dates import (
    date_key,
    day_of_week,
    easter_sunday,
    fiscal_year_label,
    iso_week_label,
    season,
)
from tarnhouse.plans.model import Setting, view
from tarnhouse.plans.warehouse.storage import conformed
from tarnhouse.sources.literals import date_spine

TRADING_DATE_RANGE = (date(2024, 1, 1), date(2026, 12, 31))
CIVIL_DATE_RANGE = (date(2025, 1, 1), date(2027, 12, 31))

# The peak retail trading months.
PEAK_MONTHS = (11, 12, 1)

# One-off bank holidays since 2000, and the regular holidays that some of them replaced.
SPECIAL_HOLIDAYS = (
    *("2002-06-03", "2002-06-04", "2011-04-29", "2012-06-04", "2012-06-05"),
    *("2020-05-08", "2022-06-02", "2022-06-03", "2022-09-19", "2023-05-08"),
)
CANCELLED_HOLIDAYS = ("2002-05-27", "2012-05-28", "2020-05-04", "2022-05-30")


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def is_peak_season(day: Column | str) -> Column:
    """Return whether the date falls in one of the peak months."""
    return month(day).isin(*PEAK_MONTHS)


def is_bank_holiday(day: Column) -> Column:
    """Return whether the date is a bank holiday in England and Wales. Weekend holidays move to the next working day."""
    month_day = month(day) * 100 + dayofmonth(day)
    weekday = F.weekday(day)
    is_fixed_holiday = ~is_weekend(day) & month_day.isin(101, 1225, 1226)
    is_substitute_day = (weekday == 0) & month_day.isin(102, 103) | (
        weekday <= 1
    ) & month_day.isin(1227, 1228)
    # The first and last Mondays of May, and the last Monday of August.
    is_monday_holiday = (weekday == 0) & (
        month_day.between(501, 507)
        | month_day.between(525, 531)
        | month_day.between(825, 831)
    )
    is_easter_holiday = datediff(day, easter_sunday(year(day))).isin(-2, 1)
    date_str = day.cast("string")
    return (
        is_fixed_holiday
        | is_substitute_day
        | is_monday_holiday
        | is_easter_holiday
        | date_str.isin(*SPECIAL_HOLIDAYS)
    ) & ~date_str.isin(*CANCELLED_HOLIDAYS)


@conformed(Setting.SESSION)
def dim_time(
    spark: SparkSession, period: tuple[date, date] = TRADING_DATE_RANGE
) -> DataFrame:
    """Build the trading calendar, one row per day. `day_of_week` starts at 0 on Sunday to match the fact tables."""
    day = col("date_day")
    return date_spine(spark, *period, "date_day").withColumns(
        {
            "day_of_week": day_of_week(day),
            "day_name": date_format(day, "EEEE"),
            "day_of_month": dayofmonth(day),
            "month_number": month(day),
            "month_name": date_format(day, "MMMM"),
            "quarter": quarter(day),
            "year": year(day),
            "iso_week": iso_week_label(day),
            "is_weekend": is_weekend(day),
            "is_peak_season": is_peak_season(day),
        }
    )


@view(Setting.SESSION)
def civil_calendar(
    spark: SparkSession, period: tuple[date, date] = CIVIL_DATE_RANGE
) -> DataFrame:
    """Build the civil calendar, one row per day with ISO weekday and week, season, bank holiday and fiscal year."""
    day = col("full_date")
    return date_spine(spark, *period, "full_date").withColumns(
        {
            "date_key": date_key(day),
            "day_of_week": date_format(day, "EEEE"),
            "day_of_week_num": F.weekday(day) + 1,
            "day_of_month": dayofmonth(day),
            "day_of_year": dayofyear(day),
            "week_of_year": weekofyear(day),
            "month_num": month(day),
            "month_name": date_format(day, "MMMM"),
            "quarter": quarter(day),
            "quarter_name": concat(lit("Q"), quarter(day)),
            "year": year(day),
            "is_weekend": is_weekend(day),
            "is_bank_holiday": is_bank_holiday(day),
            "season": season(day),
            "fiscal_year": fiscal_year_label(day),
        }
    )
