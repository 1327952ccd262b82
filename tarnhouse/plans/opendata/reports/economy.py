"""Reports on the region's companies by location and sector."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    struct,
    substring_index,
    upper,
    when,
)

from tarnhouse.functions.parsing import is_non_empty, or_zero
from tarnhouse.operators.combining import union_all
from tarnhouse.operators.ranking import earliest_per_key, top_k_with_rank
from tarnhouse.operators.rollups import roll_up_hierarchy
from tarnhouse.plans.model import Setting, view
from tarnhouse.plans.opendata import region
from tarnhouse.plans.opendata.ingest import companies, places
from tarnhouse.plans.opendata.silver import TABLES
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.raw import COMPANY_REGISTER

TOP_SECTOR_COUNT = 20

LOCATIONS = TABLES["dim_location"]
FILINGS = TABLES["fact_company_filing"]


@view(LOCATIONS, FILINGS)
def company_geography_rollup(locations: DataFrame, filings: DataFrame) -> DataFrame:
    """Count postcodes and companies at every geographic level, excluding companies at unknown postcodes."""
    # Pre-aggregate to one row per postcode so that a formation agent's address cannot become a hot key in the join.
    company_counts_df = filings.groupBy(
        upper("registered_postcode").alias("postcode")
    ).agg(
        count("*").alias("companies"),
        count_if(col("company_status") == "Active").alias("active_companies"),
    )
    postcode_counts_df = locations.join(
        company_counts_df, "postcode", "left"
    ).withColumn("postcodes", lit(1))
    return roll_up_hierarchy(
        postcode_counts_df,
        LOCATIONS.spec.hierarchy,
        ["postcodes", "companies", "active_companies"],
    )


@view(companies.companies)
def top_company_sectors(lines: DataFrame) -> DataFrame:
    """Rank the top sectors by company count, counting each company under the sector of its earliest record."""
    earliest_df = earliest_per_key(lines, ["company_number"], companies.FILE_ORDER)
    sectors_df = earliest_df.groupBy("sic_primary").agg(
        count("*").alias("company_count"), avg("company_age_years").alias("avg_age")
    )
    top_sectors_df = top_k_with_rank(
        sectors_df.orderBy(desc("company_count"), "sic_primary"),
        TOP_SECTOR_COUNT,
        "sector_rank",
    )
    return top_sectors_df.select(
        "sic_primary", "sector_rank", "company_count", "avg_age"
    )


@view(COMPANY_REGISTER)
def company_register_churn(register: DataFrame) -> DataFrame:
    """Return companies that are in the region in only one of two consecutive snapshots, with their attributes from it.

    `change` is 'moved_in' or 'moved_out' if the other snapshot lists the company elsewhere, else 'added' or 'removed'.
    """
    snapshot_dates = sorted(
        row[0] for row in register.select("snapshot_date").distinct().collect()
    )
    # Map each snapshot to its comparisons with the previous and next snapshots. The list is bounded by the date count.
    snapshot_pairs = [
        (day, later, earlier)
        for earlier, later in pairwise(snapshot_dates)
        for day in (earlier, later)
    ]
    schema = "day date, snapshot_date date, previous_snapshot_date date"

    cleaned_df = companies.clean_register_rows(register).filter(
        is_non_empty("company_number")
    )
    attributes = struct(
        "line_no", "company_name", "company_status", "postcode", "sic_primary"
    )
    regional_attributes = when(
        region.is_regional_postcode("postcode"), attributes
    ).alias("regional")
    listings_df = cleaned_df.select(
        col("snapshot_date").alias("day"), "company_number", regional_attributes
    )

    is_later = col("day") == col("snapshot_date")
    paired_df = listings_df.join(
        broadcast(create_literal_df(register.sparkSession, snapshot_pairs, schema)),
        "day",
    )
    comparison_df = paired_df.groupBy(
        "snapshot_date", "company_number", "previous_snapshot_date"
    ).agg(
        F.max(when(~is_later, col("regional"))).alias("before"),
        F.max(when(is_later, col("regional"))).alias("after"),
        (F.min("day") < F.max("day")).alias("in_both"),
    )
    entry_type = when(col("in_both"), "moved_in").otherwise("added")
    exit_type = when(col("in_both"), "moved_out").otherwise("removed")
    changed_df = comparison_df.filter(
        col("before").isNull() != col("after").isNull()
    ).withColumns(
        {
            "change": when(col("before").isNull(), entry_type).otherwise(exit_type),
            "line": coalesce("before", "after"),
        }
    )
    return changed_df.select(*comparison_df.columns[:3], "change", "line.*").drop(
        "line_no"
    )


@view(Setting.SESSION, places.postcodes, FILINGS)
def district_coverage(
    spark: SparkSession, lookups: DataFrame, filings: DataFrame
) -> DataFrame:
    """Count lookups, known postcodes and companies for every possible district in the region.

    `unplaced_companies` counts companies whose postcode was never looked up, which the geography rollup excludes.
    """
    is_district = col("record_type") == "outcode"
    lookup_codes_df = lookups.select(
        when(is_district, col("outcode")).otherwise(col("postcode")).alias("code"),
        "record_type",
    )
    company_codes_df = filings.select(
        upper("registered_postcode").alias("code"), lit("company").alias("record_type")
    )
    code_counts_df = (
        union_all([lookup_codes_df, company_codes_df])
        .groupBy("code")
        .agg(
            count_if(is_district).alias("district_lookups"),
            bool_or(col("record_type") == "postcode").alias("is_known"),
            count_if(col("record_type") == "company").alias("companies"),
        )
    )
    district_counts_df = code_counts_df.groupBy(
        substring_index("code", " ", 1).alias("outcode")
    ).agg(
        F.sum("district_lookups").alias("district_lookups"),
        count_if("is_known").alias("postcodes"),
        F.sum("companies").alias("companies"),
        F.sum(when(~col("is_known"), col("companies"))).alias("unplaced_companies"),
    )

    areas_df = create_literal_df(
        spark, [(area,) for area in region.POSTCODE_AREAS], "prefix string"
    )
    numbered_df = areas_df.withColumn(
        "number", explode(sequence(lit(1), lit(region.LAST_DISTRICT)))
    )
    all_districts_df = numbered_df.select(
        concat("prefix", "number").alias("outcode"), "prefix"
    )
    count_cols = [or_zero(name).alias(name) for name in district_counts_df.columns[1:]]
    return all_districts_df.join(district_counts_df, "outcode", "left").select(
        "outcode", "prefix", *count_cols
    )
