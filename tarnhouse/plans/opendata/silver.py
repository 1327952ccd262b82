"""Silver layer: models for the dimension, fact and bridge tables declared in a spec file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tarnhouse.plans.calendars import civil_calendar
from tarnhouse.plans.model import Input, Setting, StoredModel, Transform
from tarnhouse.plans.opendata.bronze import BronzeTable
from tarnhouse.plans.opendata.ingest import (
    aircraft,
    birds,
    companies,
    forecasts,
    landscapes,
    places,
)
from tarnhouse.plans.opendata.staging import PREPARE_STEPS
from tarnhouse.plans.opendata.table_spec import TableSpec
from tarnhouse.sources.feeds import LANDING_COLUMNS, Feeds, build_string_struct
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.raw import FEED_RECORDS, RawTable
from tarnhouse.sources.tally import Tally
from tarnhouse.specs import validate_choice, load_spec

BRONZE_SOURCES = (
    forecasts.weather,
    forecasts.wind,
    places.postcodes,
    places.airports,
    companies.companies,
    landscapes.landscapes,
    aircraft.registered_jets,
    aircraft.air_traffic,
    birds.bird_sightings,
    birds.bird_observations,
    birds.bird_photos,
)

# JSON sources that the silver tables read more than once. A build parses each once and shares the result.
SHARED_SOURCES = (forecasts.weather, places.airports, companies.companies)


@dataclass(frozen=True, eq=False, kw_only=True)
class SilverTable(StoredModel):
    """A stored model built from a `TableSpec`."""

    spec: TableSpec
    prepare: Transform

    @property
    def definition(self) -> str:
        return repr(self.spec)

    @property
    def summary(self) -> str:
        return (
            f"Silver {self.spec.table_type} table, keyed by {', '.join(self.spec.key)}."
        )

    @property
    def appends_from(self) -> RawTable | BronzeTable | None:
        source, *other_inputs = self.inputs
        if not self.spec.merges or other_inputs:
            return None
        if isinstance(source, BronzeTable) and not source.combines_records:
            return source
        return FEED_RECORDS if isinstance(source, Feeds) else None

    def decode(self, stored_df: DataFrame, metrics: Tally | None = None) -> DataFrame:
        return stored_df.drop("last_loaded", "loads") if self.spec.merges else stored_df

    def rows_to_store(self, inputs: list, lake: Lake, metrics: Tally) -> DataFrame:
        table = self.table(lake)
        return self.spec.build(
            self.prepare(*inputs),
            table.read() if self.spec.merges and table.exists() else None,
        )


def load_silver_tables(
    spec_path: str | None = None, packaged_name: str = "silver_tables.toml"
) -> dict[str, SilverTable]:
    """Load the silver tables, keyed by name, from `spec_path` or, by default, from the packaged spec file."""
    available_inputs: dict[str, Input] = {
        model.name: model for model in (*BRONZE_SOURCES, civil_calendar)
    }
    available_inputs["as_of"] = Setting.AS_OF
    tables: dict[str, SilverTable] = {}
    for table_type, entries in load_spec(packaged_name, spec_path).items():
        for name, entry in entries.items():
            tables[name] = _build_model(
                TableSpec.parse(table_type, name, entry), available_inputs | tables
            )
    return tables


def _build_model(spec: TableSpec, available_inputs: dict[str, Input]) -> SilverTable:
    for name in spec.reads or ():
        validate_choice(f"an input of {spec.name}", name, available_inputs)
    if spec.feed:
        inputs = (
            Feeds(
                **{
                    spec.feed: build_string_struct(
                        column.source for column in spec.columns.values()
                    )
                }
            ),
        )
    else:
        inputs = tuple(available_inputs[name] for name in spec.reads)
    prepare = _resolve_prepare_step(spec)

    def transform(*input_dfs) -> DataFrame:
        return spec.build_unstored(prepare(*input_dfs))

    layer = f"odl/{spec.table_type}"
    return SilverTable(
        spec.name,
        transform,
        inputs,
        layer,
        spec.partition_by,
        keep_if_empty=True,
        spec=spec,
        prepare=prepare,
    )


def _resolve_prepare_step(spec: TableSpec) -> Transform:
    if spec.prepare:
        validate_choice(f"the preparation of {spec.name}", spec.prepare, PREPARE_STEPS)
        return PREPARE_STEPS[spec.prepare]
    if spec.feed:
        return lambda records: records.select(*LANDING_COLUMNS, f"`{spec.feed}`.*")
    return lambda df: df


TABLES = load_silver_tables()
