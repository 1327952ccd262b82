"""Storage for warehouse models: conformed dimensions and facts in `odl`, marts in `adl`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tarnhouse.plans.model import Input, StoredModel, Transform
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.tables import Snapshot
from tarnhouse.sources.tally import Tally

RUN_TIMESTAMP_COLUMN = "dwh_created_at"


@dataclass(frozen=True, eq=False)
class WarehouseTable(StoredModel):
    """A table registered in the catalog as `<layer>.<name>`. Conformed tables get a run timestamp audit column."""

    def decode(self, stored_df: DataFrame, metrics: Tally | None = None) -> DataFrame:
        return stored_df.drop(RUN_TIMESTAMP_COLUMN)

    def write(self, df: DataFrame, lake: Lake, **metadata) -> Snapshot:
        if self.layer == "odl":
            df = df.withColumn(
                RUN_TIMESTAMP_COLUMN,
                lit(lake.run_time.isoformat()).cast("timestamp_ntz"),
            )
        snapshot = super().write(df, lake, **metadata)
        lake.name_in_catalog(self.layer, self.name, snapshot)
        return snapshot


def conformed(*inputs: Input) -> Callable[[Transform], WarehouseTable]:
    """Declare a transform as a conformed dimension, fact or lookup table in the `odl` layer."""
    return lambda transform: WarehouseTable(
        transform.__name__, transform, inputs, "odl"
    )


def mart(*inputs: Input) -> Callable[[Transform], WarehouseTable]:
    """Declare a transform as a data mart in the `adl` layer."""
    return lambda transform: WarehouseTable(
        transform.__name__, transform, inputs, "adl"
    )


def add_brand_tier(df: DataFrame, brands_df: DataFrame) -> DataFrame:
    """Add `brand_tier` from the brands lookup table. Unmatched brands get null."""
    return df.join(brands_df.select("brand", "brand_tier"), "brand", "left")
