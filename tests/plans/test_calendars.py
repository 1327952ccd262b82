from datetime import date

from dateutil.easter import easter
from pyspark.sql.functions import col

from tarnhouse.functions.dates import easter_sunday
from tarnhouse.plans.calendars import is_bank_holiday
from tarnhouse.sources.literals import date_spine
from tests.comparing import values

# Official bank holidays for England and Wales, as published by the government.
PUBLISHED_BANK_HOLIDAYS = {
    2020: "01-01 04-10 04-13 05-08 05-25 08-31 12-25 12-28",
    2021: "01-01 04-02 04-05 05-03 05-31 08-30 12-27 12-28",
    2022: "01-03 04-15 04-18 05-02 06-02 06-03 08-29 09-19 12-26 12-27",
    2023: "01-02 04-07 04-10 05-01 05-08 05-29 08-28 12-25 12-26",
    2024: "01-01 03-29 04-01 05-06 05-27 08-26 12-25 12-26",
}


def test_computed_bank_holidays_match_published_dates(spark):
    dates_df = date_spine(spark, date(2020, 1, 1), date(2024, 12, 31), "day")
    expected = [
        date.fromisoformat(f"{year}-{day}")
        for year, holidays in PUBLISHED_BANK_HOLIDAYS.items()
        for day in holidays.split()
    ]
    assert values(dates_df.filter(is_bank_holiday(col("day"))), "day") == expected


def test_easter_sunday_matches_dateutil(spark):
    easter_df = spark.range(1600, 3000).select(
        easter_sunday(col("id").cast("int")).alias("day")
    )
    assert values(easter_df, "day") == list(map(easter, range(1600, 3000)))
