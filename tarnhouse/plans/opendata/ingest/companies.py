"""Bronze ingestion of the national company register, published monthly as a full CSV snapshot."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    datediff,
    floor,
    get,
)

from tarnhouse.functions.dates import date_literal
from tarnhouse.functions.parsing import (
    is_non_empty,
    null_to_empty,
    null_to_false,
    parse_day_first_date,
    parse_whole_number_or_zero,
    trimmed,
)
from tarnhouse.operators.combining import union_all
from tarnhouse.plans.model import Setting
from tarnhouse.plans.opendata.bronze import json_bronze
from tarnhouse.plans.opendata.region import is_regional_postcode
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.csv_files import read_csv
from tarnhouse.sources.raw import COMPANY_REGISTER

# Maps each column name to its header in the published CSV files.
CSV_HEADERS = {
    "company_name": "CompanyName",
    "company_number": "CompanyNumber",
    "postcode": "RegAddress.PostCode",
    "post_town": "RegAddress.PostTown",
    "county": "RegAddress.County",
    "company_status": "CompanyStatus",
    "company_category": "CompanyCategory",
    "incorporation_date": "IncorporationDate",
    "account_category": "Accounts.AccountCategory",
    "num_mort_charges": "Mortgages.NumMortCharges",
    "sic_text_1": "SICCode.SicText_1",
    "sic_text_2": "SICCode.SicText_2",
    "sic_text_3": "SICCode.SicText_3",
    "sic_text_4": "SICCode.SicText_4",
    "uri": "URI",
}

# Sort key that orders rows across snapshots.
FILE_ORDER = ("ingest_date", "line_no")


def read_register_files(
    spark: SparkSession, paths_by_date: Mapping[date, str], last_line_no: int = 0
) -> DataFrame:
    """Read published CSVs into the raw register schema, given a mapping of snapshot date to file or directory.

    Line numbers continue from `last_line_no`. `line_id` is derived from the file and row position, so it is stable
    across reads.
    """
    headers = {name: [header] for name, header in CSV_HEADERS.items()}

    def read_snapshot(snapshot_date: date) -> tuple[DataFrame, int]:
        df = read_csv(spark, paths_by_date[snapshot_date], headers)
        return (
            df.withColumn("snapshot_date", date_literal(snapshot_date)),
            df.agg(F.max("line_no")).first()[0],
        )

    snapshot_dfs = []
    for df, max_line_no in run_in_parallel(spark, read_snapshot, sorted(paths_by_date)):
        snapshot_dfs.append(df.withColumn("line_no", col("line_no") + last_line_no))
        last_line_no += max_line_no or 0
    line_id = concat_ws(":", "file_id", "position").alias("line_id")
    return union_all(snapshot_dfs).select(
        "line_no", "snapshot_date", *CSV_HEADERS, line_id
    )


def clean_register_rows(register: DataFrame) -> DataFrame:
    """Trim the CSV columns, replace nulls with empty strings, and add `sic_codes` and `sic_primary`."""
    trimmed_df = register.withColumns(
        {name: null_to_empty(trimmed(name)) for name in CSV_HEADERS}
    )
    sic_codes = array_remove(
        array("sic_text_1", "sic_text_2", "sic_text_3", "sic_text_4"), ""
    )
    return trimmed_df.withColumns(
        {"sic_codes": sic_codes, "sic_primary": null_to_empty(get(sic_codes, 0))}
    )


@json_bronze(
    COMPANY_REGISTER,
    Setting.AS_OF,
    origin="line_id",
    count_scanned=True,
    breakdown={"nw": "count(*)"},
    landed_breakdown={"total": "count(*)"},
    licence="OGL v3.0",
    fields="""line_no bigint, company_number string, company_name string, company_status string,
        company_category string, incorporation_date string, company_age_years int, postcode string, post_town string,
        county string, sic_codes array<string>, sic_primary string, account_category string, num_charges int,
        has_charges boolean, uri string, line_id string""",
)
def companies(register: DataFrame, as_of: date) -> DataFrame:
    """Return the region's cleaned rows from every snapshot, with company age on `as_of`, SIC codes and charge count."""
    cleaned_df = clean_register_rows(register)
    age_days = datediff(date_literal(as_of), parse_day_first_date("incorporation_date"))
    num_charges = parse_whole_number_or_zero("num_mort_charges")
    return cleaned_df.filter(
        is_regional_postcode("postcode") & is_non_empty("company_number")
    ).select(
        "line_no",
        col("snapshot_date").alias("ingest_date"),
        "company_number",
        "company_name",
        "company_status",
        "company_category",
        "incorporation_date",
        floor(age_days / 365).cast("int").alias("company_age_years"),
        "postcode",
        "post_town",
        "county",
        "sic_codes",
        "sic_primary",
        "account_category",
        num_charges.alias("num_charges"),
        null_to_false(num_charges > 0).alias("has_charges"),
        "uri",
        col("line_id" if "line_id" in register.columns else "line_no")
        .cast("string")
        .alias("line_id"),
    )
