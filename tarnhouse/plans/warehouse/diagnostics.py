"""Diagnostic queries for on-call engineers investigating data test failures."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    trunc,
)

from tarnhouse.functions.dates import date_literal
from tarnhouse.functions.parsing import or_zero
from tarnhouse.operators.combining import union_all
from tarnhouse.operators.gaps import find_date_gaps
from tarnhouse.operators.versioning import get_latest_versions
from tarnhouse.plans.model import Setting, view
from tarnhouse.plans.retail.models import dim_customers, fact_orders
from tarnhouse.sources.raw import (
    AD_REPORTS,
    CUSTOMER_HISTORY,
    HISTORY_TABLES,
    ORDER_HISTORY,
    WEB_SESSIONS,
    HistoryTable,
)
from tarnhouse.sources.scratch import materialise


def _find_same_day_duplicates(history: DataFrame, table: HistoryTable) -> DataFrame:
    key_cols = ["brand", table.id, "ingest_date"]
    # Duplicates are rare, so find them by key first and shuffle the content columns only for those rows.
    duplicate_keys_df = materialise(
        history.groupBy(*key_cols).count().filter("count > 1")
    )
    content_counts_df = (
        history.join(duplicate_keys_df, key_cols, "left_semi")
        .groupBy(*key_cols, *table.content[1:])
        .count()
    )
    duplicates_df = content_counts_df.groupBy(*key_cols).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_contents")
    )
    return duplicates_df.select(
        lit(table.dataset).alias("dataset"),
        "brand",
        col(table.id).alias("natural_key"),
        "ingest_date",
        "row_count",
        "distinct_contents",
        (col("distinct_contents") > 1).alias("is_conflict"),
    )


@view(*HISTORY_TABLES)
def history_duplicate_keys(*histories: DataFrame) -> DataFrame:
    """Find keys that are duplicated within an ingest date, flagging a conflict when their contents differ."""
    return union_all(map(_find_same_day_duplicates, histories, HISTORY_TABLES))


def _summarise_record_versions(history: DataFrame, table: HistoryTable) -> DataFrame:
    return history.groupBy("brand", col(table.id).alias("id")).agg(
        lit(table.dataset).alias("dataset"),
        count("*").alias("version_count"),
        F.max("ingest_date").alias("ingest_date"),
    )


@view(Setting.AS_OF, *HISTORY_TABLES)
def history_load_diagnostics(as_of: date, *histories: DataFrame) -> DataFrame:
    """Report the distribution of versions per record and the ingestion lag in days, by dataset and brand."""
    version_counts_df = union_all(
        map(_summarise_record_versions, histories, HISTORY_TABLES)
    )
    distribution_df = version_counts_df.groupBy(
        "dataset", "brand", "version_count"
    ).agg(
        count("*").alias("records"),
        F.sum("version_count").alias("history_rows"),
        (count_if(col("id").isNull()) * col("version_count")).alias("null_key_rows"),
        F.max("ingest_date").alias("latest_ingest_date"),
    )
    last_ingest_date = F.max("latest_ingest_date").over(
        Window.partitionBy("dataset", "brand")
    )
    return distribution_df.withColumn(
        "brand_days_behind", datediff(date_literal(as_of), last_ingest_date)
    )


# The date column to check for gaps in each table.
_DATE_SERIES = {
    **dict.fromkeys(HISTORY_TABLES, "ingest_date"),
    AD_REPORTS: "date_nk",
    WEB_SESSIONS: "date_nk",
    fact_orders: "order_date",
}


@view(*_DATE_SERIES)
def date_gap_report(*tables: DataFrame) -> DataFrame:
    """Find ranges of missing ingest dates or business dates, per table and brand."""
    dates_df = union_all(
        df.select(lit(source.name).alias("model"), "brand", col(date_col).alias("day"))
        for df, (source, date_col) in zip(tables, _DATE_SERIES.items(), strict=True)
    )
    return find_date_gaps(dates_df, ["model", "brand"], "day")


@view(ORDER_HISTORY, dim_customers, CUSTOMER_HISTORY)
def orphan_orders(
    order_history: DataFrame, customers: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Find buyers missing from the customer dimension, either never loaded or merged into another account by email."""
    join_keys = ["brand", "customer_id"]
    orders_df = get_latest_versions(order_history, ORDER_HISTORY).filter(
        col("customer_id").isNotNull()
    )
    # Pre-aggregate to one row per buyer so that a guest account with most of the orders does not skew the joins.
    buyers_df = orders_df.groupBy(*join_keys).agg(
        count("*").alias("orphan_orders"), F.sum("total_amount").alias("orphan_revenue")
    )
    orphans_df = buyers_df.join(
        customers.select("brand", col("customer_nk").alias("customer_id")),
        join_keys,
        "left_anti",
    )
    loaded_customers_df = (
        customer_history.select(*join_keys)
        .distinct()
        .withColumn("cause", lit("merged_by_email"))
    )
    return orphans_df.join(loaded_customers_df, join_keys, "left").select(
        *join_keys,
        coalesce("cause", lit("never_loaded")).alias("cause"),
        "orphan_orders",
        "orphan_revenue"
    )


@view(AD_REPORTS)
def ad_restatement_report(ad_reports: DataFrame) -> DataFrame:
    """Report the spend that the marts overcount due to duplicate or restated lines, by month, brand and platform.

    A line's settled spend comes from its latest ingest date, with ties broken by the highest spend.
    """
    line_keys = [
        "date_nk",
        "brand",
        "platform",
        "account_id",
        "campaign_id",
        "ad_id",
        "publisher_platform",
        "device",
    ]
    lines_df = ad_reports.groupBy(*line_keys).agg(
        count("*").alias("deliveries"),
        (F.min("spend") != F.max("spend")).alias("is_restated"),
        F.sum("spend").alias("reported"),
        F.max(struct("ingest_date", "spend"))["spend"].alias("settled"),
    )
    reported_spend = or_zero(F.sum("reported"))
    settled_spend = or_zero(F.sum("settled"))
    return lines_df.groupBy(
        trunc("date_nk", "month").alias("month_start"), "brand", "platform"
    ).agg(
        count("*").alias("lines"),
        count_if(col("deliveries") > 1).alias("repeated_lines"),
        count_if("is_restated").alias("restated_lines"),
        settled_spend.alias("settled_spend"),
        (reported_spend - settled_spend)
        .cast("decimal(22,2)")
        .alias("overcounted_spend"),
    )
