"""Gap detection for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, date_add, date_sub, datediff, lag


def find_date_gaps(
    df: DataFrame, series_key: Sequence[str], date_col: str
) -> DataFrame:
    """Return one row per range of consecutive missing dates between the first and last date of each series.

    Dates are deduplicated first, so each window partition holds at most one row per calendar day.
    """
    window = Window.partitionBy(*series_key).orderBy(date_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_date = lag(date_col).over(window)
    intervals_df = (
        df.select(*series_key, date_col)
        .distinct()
        .select(
            *series_key,
            date_add(previous_date, 1).alias("gap_start"),
            date_sub(date_col, 1).alias("gap_end"),
            (datediff(date_col, previous_date) - 1).alias("missing_days"),
            count(date_col).over(unbounded_window).alias("days_covered"),
        )
    )
    return intervals_df.filter(col("missing_days") > 0)
