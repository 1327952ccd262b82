"""Bronze layer: append-only tables of all landed records, stored as typed rows or JSON partitioned by ingest date."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get_json_object,
    struct,
    to_json,
)

from tarnhouse.functions.dates import is_date_in
from tarnhouse.functions.json_text import JSON_WRITE_OPTIONS, parse_json_object
from tarnhouse.plans.model import Input, StoredModel, Transform
from tarnhouse.sources.feeds import Feeds
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.raw import FEED_RECORDS, RawTable
from tarnhouse.sources.scratch import materialise_with_dates
from tarnhouse.sources.tables import Snapshot, Table
from tarnhouse.sources.tally import Tally

ENVELOPE_SCHEMA = "ingest_date date, json string"


@dataclass(frozen=True, eq=False, kw_only=True)
class BronzeTable(StoredModel):
    """An append-only table with idempotent loads: each landed record is ingested once, even if a load is retried.

    `origin` is the column that identifies a row's source record. Loads are incremental and read only new files, unless
    `combines_records` is set because the source also needs earlier records.

    The load manifest records the SQL aggregates in `counts` over the new rows and, if `count_scanned` is set, the
    number of records scanned. It also includes the `licence` and a per-item breakdown: `breakdown` defines SQL
    aggregates over the new rows, and `landed_breakdown` defines aggregates over the raw rows matching `landed_where`.
    Metrics are observed during the write, except for distinct counts and aggregates over a subset of the raw table.
    """

    origin: str = "record_id"
    combines_records: bool = False
    counts: Mapping[str, str] = field(default_factory=dict)
    count_scanned: bool = False
    breakdown: Mapping[str, str] = field(default_factory=dict)
    landed_breakdown: Mapping[str, str] = field(default_factory=dict)
    landed_where: str = "true"
    licence: str | None = None

    @property
    def raw_table(self) -> RawTable:
        """The raw landing table for this source."""
        return FEED_RECORDS if isinstance(self.inputs[0], Feeds) else self.inputs[0]

    @property
    def appends_from(self) -> RawTable | None:
        return None if self.combines_records else self.raw_table

    def landed(self, raw_df: DataFrame) -> DataFrame:
        """Filter the raw table to this source's rows, including malformed ones."""
        if isinstance(self.inputs[0], Feeds):
            return raw_df.filter(col("feed").isin(*self.inputs[0].payload_types))
        return raw_df.filter(self.landed_where)

    def rows_to_store(self, inputs: list, lake: Lake, metrics: Tally) -> DataFrame:
        landed_df, *settings = inputs
        landed_aggs = {"scanned_records": count("*")} if self.count_scanned else {}
        if self.landed_where == "true":
            landed_aggs |= _get_observable_aggregates(self.landed_breakdown)
        df = self(metrics.watch(landed_df, **landed_aggs), *settings)
        table = self.table(lake)
        if table.exists():
            df, ingest_dates = materialise_with_dates(df, "ingest_date")
            existing_df = table.read().filter(is_date_in("ingest_date", ingest_dates))
            origin_key = (
                self.stored_origin()
                .try_cast(df.schema[self.origin].dataType)
                .alias(self.origin)
            )
            existing_keys_df = existing_df.select("ingest_date", origin_key).distinct()
            df = df.join(
                existing_keys_df, existing_keys_df.columns, "left_anti"
            ).select(df.columns)
        breakdown_aggs = {name: expr(sql) for name, sql in self.breakdown.items()}
        return metrics.watch(
            df, **breakdown_aggs, **_get_observable_aggregates(self.counts)
        )

    def write(self, df: DataFrame, lake: Lake, **metadata) -> Snapshot:
        return self.table(lake).append(self.encode(df), **metadata)

    def describe_write(self, inputs: list, lake: Lake, write_metrics: dict) -> dict:
        if self.counts.keys() - write_metrics.keys():
            appended_df = self.decode(self.table(lake).read_last_append())
            write_metrics |= (
                appended_df.agg(*build_aggregate_columns(self.counts))
                .collect()[0]
                .asDict()
            )
        breakdown = {
            name: write_metrics.pop(name)
            for name in (*self.breakdown, *self.landed_breakdown)
            if name in write_metrics
        }
        if self.landed_breakdown.keys() - breakdown.keys():
            breakdown |= (
                self.landed(inputs[0])
                .agg(*build_aggregate_columns(self.landed_breakdown))
                .collect()[0]
                .asDict()
            )
        return write_metrics | {"breakdown": breakdown, "licence": self.licence}

    def stored_origin(self) -> Column:
        """Return the expression that extracts the `origin` key from a stored row."""
        return col(self.origin)

    def encode(self, records_df: DataFrame) -> DataFrame:
        """Convert typed records to the storage schema."""
        return records_df


@dataclass(frozen=True, eq=False, kw_only=True)
class JsonBronzeTable(BronzeTable):
    """A bronze table stored as {ingest_date, json}, so a source can add fields without a schema migration.

    `fields` is the schema applied on read. `unpack` converts records with other layouts to the current schema.
    """

    fields: str
    unpack: Transform | None = None

    def table(self, lake: Lake) -> Table:
        return lake.table(self.folder, "ingest_date", clustered=True)

    def read(
        self, lake: Lake, metrics: Tally | None = None, folders: list[str] | None = None
    ) -> DataFrame:
        records_df = self.decode(
            self.table(lake).read(ENVELOPE_SCHEMA, folders), metrics
        )
        return self.unpack(records_df) if self.unpack else records_df

    def decode(self, stored_df: DataFrame, metrics: Tally | None = None) -> DataFrame:
        record = parse_json_object("json", f"struct<{self.fields}>")
        # The explode blocks predicate pushdown, which would duplicate the JSON parsing in every downstream field filter.
        parsed_df = stored_df.select(
            "ingest_date", explode(array(record)).alias("record")
        )
        if metrics:
            parsed_df = metrics.watch(
                parsed_df,
                **{f"unreadable_{self.name}": count_if(col("record").isNull())},
            )
        return parsed_df.filter(col("record").isNotNull()).select(
            "ingest_date", "record.*"
        )

    def stored_origin(self) -> Column:
        return get_json_object("json", f"$.{self.origin}")

    def encode(self, records_df: DataFrame) -> DataFrame:
        record = struct(*[name for name in records_df.columns if name != "ingest_date"])
        # Landed files are already clustered by date, so ingestion needs no shuffle. Sort within partitions before
        # serializing, because typed rows are several times smaller than their JSON.
        sorted_df = records_df.sortWithinPartitions("ingest_date")
        return sorted_df.select(
            "ingest_date", to_json(record, JSON_WRITE_OPTIONS).alias("json")
        )


def build_aggregate_columns(sql_by_name: Mapping[str, str]) -> list[Column]:
    """Convert named SQL aggregate expressions to aliased columns."""
    return [expr(sql).alias(name) for name, sql in sql_by_name.items()]


def _get_observable_aggregates(sql_by_name: Mapping[str, str]) -> dict[str, Column]:
    """Return the aggregates that Spark can compute as observed metrics. Distinct counts need a shuffle, so skip them."""
    return {
        name: expr(sql)
        for name, sql in sql_by_name.items()
        if "DISTINCT" not in sql.upper()
    }


def create_bronze_table(table: RawTable) -> BronzeTable:
    """Create the bronze table for a raw table that is already typed."""

    def add_ingest_date(raw_df: DataFrame) -> DataFrame:
        """All raw records, including redeliveries, with their ingest date."""
        return raw_df.withColumn("ingest_date", col("ingested_at").cast("date"))

    return BronzeTable(table.name, add_ingest_date, (table,), "rdl")


def typed_bronze(*inputs: Input, **options) -> Callable[[Transform], BronzeTable]:
    """Declare a function as the ingestion transform for a typed bronze table."""
    return lambda transform: BronzeTable(
        transform.__name__, transform, inputs, "rdl", **options
    )


def json_bronze(*inputs: Input, **options) -> Callable[[Transform], JsonBronzeTable]:
    """Declare a function as the ingestion transform for a JSON bronze table."""
    return lambda transform: JsonBronzeTable(
        transform.__name__, transform, inputs, "rdl", **options
    )
