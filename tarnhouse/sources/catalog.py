"""Register existing Parquet data in the Spark catalog without copying or modifying it."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.errors import SPARK_ERRORS, summary
from tarnhouse.session import run_in_parallel
from tarnhouse.sources import files
from tarnhouse.sources.tables import Table

log = logging.getLogger(__name__)

# Spark replaces a view by dropping and recreating it, which fails if two threads do so concurrently.
_VIEW_LOCK = Lock()

# Table property that marks tables created by this library and fingerprints the data they point to.
_LOCATION_PROPERTY = "tarnhouse.points_at"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(
    spark: SparkSession, schema: str, location: str, comment: str = ""
) -> None:
    """Create a schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} COMMENT {_quote_literal(comment)} LOCATION {_quote_literal(location)}"
    )


def create_parquet_view(
    spark: SparkSession, schema: str, name: str, location: str
) -> None:
    """Create or replace the view `schema.name` over the Parquet files at `location`."""
    view_name = _quote_identifier(schema, name)
    with _VIEW_LOCK:
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.{_quote_identifier(location)}"
        )


def register_table(
    spark: SparkSession, schema: str, name: str, location: str, comment: str = ""
) -> str:
    """Register Parquet files as an external table, keeping column types and order, and return its qualified name.

    Partition columns are inferred from the directory layout. A table not created by this library is left unchanged.
    One created by this library is recreated if its location has changed, without touching the files at either location.
    """
    table_name = _quote_identifier(schema, name)
    location = files.qualify_path(spark, location)
    if not files.exists(spark, location):
        raise FileNotFoundError(f"there is no data at {location}")
    is_owned = _try_create_external_table(
        spark,
        table_name,
        f"USING parquet COMMENT {_quote_literal(comment)} LOCATION {_quote_literal(location)}",
    )
    if is_owned and _describe_table(spark, table_name).get("partition_columns"):
        spark.sql(f"REPAIR TABLE {table_name} ADD PARTITIONS")
    spark.catalog.refreshTable(table_name)
    return table_name


def register_lake_table(table: Table, schema: str, name: str, comment: str = "") -> str:
    """Register a lake table in place as an external table and return its qualified name.

    Only directories in the current snapshot are added as partitions, so readers never see superseded or uncommitted
    writes. A table that spans several writes gets a trailing `write` partition column. A catalog table not created
    by this library is left unchanged.
    """
    spark = table.spark
    table_name = _quote_identifier(schema, name)
    location, leaf_dirs = table.path, [
        leaf_dir.split("/") for leaf_dir in table.leaf_folders()
    ]
    columns_ddl = table.read().schema.toNullable().toDDL()
    partition_cols = list(filter(None, [table.partition_by]))
    if len(write_dirs := {segments[0] for segments in leaf_dirs}) == 1:
        location, leaf_dirs = f"{location}/{write_dirs.pop()}", [
            segments[1:] for segments in leaf_dirs if segments[1:]
        ]
    else:
        columns_ddl = f"{columns_ddl}, write string"
        partition_cols = [*partition_cols, "write"]

    def build_partition_spec(segments: list[str]) -> str:
        values = (
            f"{_quote_identifier(column)} = {_quote_literal(value)}"
            for column, value in (segment.split("=") for segment in segments)
        )
        return f"PARTITION ({', '.join(values)}) LOCATION {_quote_literal('/'.join([location, *segments]))}"

    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_cols))})"
        if partition_cols
        else ""
    )
    definition = f"({columns_ddl}) USING parquet {partition_clause} COMMENT {_quote_literal(comment)} LOCATION {_quote_literal(location)}"
    partition_specs = " ".join(map(build_partition_spec, leaf_dirs))
    if (
        _try_create_external_table(spark, table_name, definition, partition_specs)
        and partition_specs
    ):
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
    return table_name


def _try_create_external_table(
    spark: SparkSession, table_name: str, definition: str, partition_specs: str = ""
) -> bool:
    """Create an external table, or recreate it if outdated. Return False if this library does not own the table."""
    fingerprint = hashlib.sha256(f"{definition} {partition_specs}".encode()).hexdigest()
    if spark.catalog.tableExists(table_name):
        existing_fingerprint = (
            _describe_table(spark, table_name)
            .get("table_properties", {})
            .get(_LOCATION_PROPERTY)
        )
        if existing_fingerprint is None:
            log.warning("%s was made by someone else, and is left as it is", table_name)
        if existing_fingerprint in (None, fingerprint):
            return existing_fingerprint == fingerprint
        spark.sql(f"DROP TABLE {table_name}")
    spark.sql(
        f"CREATE TABLE {table_name} {definition} TBLPROPERTIES ('{_LOCATION_PROPERTY}' = '{fingerprint}')"
    )
    return True


def _describe_table(spark: SparkSession, table_name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} AS JSON").collect()[0][0]
    )


def register_views(
    spark: SparkSession, readers: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, str]:
    """Register each reader's DataFrame as a temporary view. Return error messages by name for the views that failed."""
    errors = {}

    def register_view(name: str) -> None:
        try:
            readers[name]().createOrReplaceTempView(name)
        except SPARK_ERRORS as error:
            errors[name] = summary(error)
            log.warning("view %s is not available: %s", name, errors[name])

    run_in_parallel(spark, register_view, readers)
    return errors
