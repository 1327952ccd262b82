"""Load auditing: counts of landed and usable records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count,
    count_if,
    lit,
    map_from_arrays,
    substring,
    translate,
    upper,
    when,
)

from tarnhouse.functions.json_text import is_json_object
from tarnhouse.functions.parsing import or_zero
from tarnhouse.plans.opendata.bronze import BronzeTable, build_aggregate_columns


def build_load_manifests(feed_records: DataFrame) -> DataFrame:
    """Count parseable and malformed records per feed and day. Every landed record is counted once."""
    records = feed_records.withColumn("is_readable", is_json_object("payload"))
    subject_counts = records.groupBy(
        "feed", col("ingested_at").cast("date").alias("ingest_date"), "subject"
    ).agg(
        F.max("ingested_at").alias("last_arrival"),
        count("*").alias("landed"),
        count_if("is_readable").alias("readable"),
    )
    finished_at = F.max("last_arrival")
    readable_count = F.sum("readable")
    # Pattern-based formatting would use the session time zone and shift timestamps that fall in the DST gap.
    timestamp_str = translate(substring(finished_at.cast("string"), 1, 19), " -:", "T")
    return subject_counts.groupBy("feed", "ingest_date").agg(
        concat(upper("feed"), lit("-"), timestamp_str, lit("Z")).alias("manifest_id"),
        finished_at.alias("finished_at"),
        readable_count.alias("total_records"),
        (F.sum("landed") - readable_count).alias("unreadable_records"),
        count_if(col("subject").isNotNull() & (col("readable") > 0)).alias(
            "distinct_subjects"
        ),
        when(readable_count > 0, "OK").otherwise("EMPTY").alias("status"),
    )


def build_load_breakdown(
    source: BronzeTable, raw_df: DataFrame, ingested_df: DataFrame
) -> DataFrame:
    """Return one row per day on which the source landed data, with a `breakdown` of counts per item, including zeros.

    For a source with several record types, `lacks_record_type` is true on days when any type is missing.
    """
    load_date = col(
        "snapshot_date" if "snapshot_date" in raw_df.columns else "ingested_at"
    ).cast("date")
    landed_by_date = source.landed(raw_df).groupBy(load_date.alias("ingest_date"))
    landed_counts = landed_by_date.agg(
        lit(source.name).alias("source"),
        *build_aggregate_columns(source.landed_breakdown)
    )
    ingested_counts = ingested_df.groupBy("ingest_date").agg(
        count("*").alias("total_records"), *build_aggregate_columns(source.breakdown)
    )

    item_names = [*source.breakdown, *source.landed_breakdown]
    counts = array(*map(or_zero, item_names))
    return landed_counts.join(ingested_counts, "ingest_date", "left").select(
        "source",
        "ingest_date",
        map_from_arrays(lit(item_names), counts).alias("breakdown"),
        or_zero("total_records").alias("total_records"),
        when(col("total_records") > 0, "OK").otherwise("EMPTY").alias("status"),
        (array_contains(counts, 0) & lit("record_type" in ingested_df.columns)).alias(
            "lacks_record_type"
        ),
        lit(source.licence).cast("string").alias("licence"),
    )
