"""Models: DataFrame transformations that declare their inputs and how they are materialized."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame

from tarnhouse.sources.feeds import Feeds
from tarnhouse.sources.lake import Lake
from tarnhouse.sources.raw import RawTable
from tarnhouse.sources.tables import Snapshot, Table
from tarnhouse.sources.tally import Tally

Transform = Callable[..., DataFrame]


class Setting(Enum):
    """A model input that comes from the run context rather than a table."""

    SESSION = auto()
    AS_OF = auto()


@dataclass(frozen=True, eq=False)
class Model:
    """A transformation that is computed on demand. Call it with DataFrames to run it standalone."""

    name: str
    transform: Transform
    inputs: tuple["Input", ...]

    def __call__(self, *inputs) -> DataFrame:
        return self.transform(*inputs)

    def upstream(self) -> set["Model"]:
        """Return all direct and transitive upstream models."""
        parents = {source for source in self.inputs if isinstance(source, Model)}
        return parents.union(*[parent.upstream() for parent in parents])


Input = Model | RawTable | Feeds | Setting


@dataclass(frozen=True, eq=False)
class StoredModel(Model):
    """A model that is materialized as a table in a lake layer. Each run overwrites the table."""

    layer: str
    partition_by: str | None = None
    keep_if_empty: bool = False

    @property
    def folder(self) -> str:
        """The table path, relative to the lake root."""
        return f"{self.layer}/{self.name}"

    @property
    def summary(self) -> str:
        """The table description for the catalog: the first line of the transform's docstring, or the model name."""
        return (self.transform.__doc__ or self.name).partition("\n")[0]

    @property
    def definition(self) -> str:
        """A fingerprint of the model's declaration. When it changes, the next build does not skip the model."""
        return self.folder

    @property
    def appends_from(self) -> "RawTable | StoredModel | None":
        """The raw or append-only table whose new rows are sufficient to load this model incrementally, if any."""
        return None

    def table(self, lake: Lake) -> Table:
        """Return the model's underlying lake table."""
        return lake.table(self.folder, self.partition_by)

    def read(
        self, lake: Lake, metrics: Tally | None = None, folders: list[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to `folders`. Skipped rows are counted in `metrics`."""
        return self.decode(self.table(lake).read(folders=folders), metrics)

    def decode(self, stored_df: DataFrame, metrics: Tally | None = None) -> DataFrame:
        """Convert stored rows to the transform's output schema."""
        return stored_df

    def rows_to_store(self, inputs: list, lake: Lake, metrics: Tally) -> DataFrame:
        """Compute the rows to write. Models that merge into their target table also read it from the lake."""
        return self(*inputs)

    def write(self, df: DataFrame, lake: Lake, **metadata) -> Snapshot:
        """Write the rows to the model's table."""
        return self.table(lake).replace(df, self.keep_if_empty, **metadata)

    def describe_write(self, inputs: list, lake: Lake, write_metrics: dict) -> dict:
        """Build the manifest fields for a write from the metrics collected during it."""
        return write_metrics


def view(*inputs: Input) -> Callable[[Transform], Model]:
    """Declare a function as a non-materialized model of the given inputs."""
    return lambda transform: Model(transform.__name__, transform, inputs)


def silver(*inputs: Input) -> Callable[[Transform], StoredModel]:
    """Declare a conformed silver table. An empty result indicates a source outage, so the existing table is kept."""
    return lambda transform: StoredModel(
        transform.__name__, transform, inputs, "odl", keep_if_empty=True
    )


def gold(*inputs: Input) -> Callable[[Transform], StoredModel]:
    """Declare a gold reporting table."""
    return lambda transform: StoredModel(transform.__name__, transform, inputs, "adl")
