"""Parse and validate silver table specs, and build the tables they describe."""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tarnhouse.functions.parsing import is_non_empty, parse_as
from tarnhouse.operators.checks import Check
from tarnhouse.operators.ranking import earliest_per_key, latest, latest_values
from tarnhouse.operators.rollups import AGGREGATIONS
from tarnhouse.operators.slowly_changing import (
    merge_overwriting,
    merge_versions,
    assign_surrogate_keys,
)
from tarnhouse.sources.feeds import ARRIVAL_ORDER
from tarnhouse.sources.scratch import materialise
from tarnhouse.specs import SpecError, validate_choice, validate_fields

TABLE_TYPES = ("dim", "fact", "map")

_MERGE_FUNCTIONS = {"merge": merge_overwriting, "versioned": merge_versions}
_HISTORY_MODES = ("as_is", "keep_first", "overwrite", *_MERGE_FUNCTIONS)
_PRIMITIVE_TYPES = (
    "string",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "date",
    "timestamp_ntz",
)
_OPTIONAL_FIELDS = {
    "reads",
    "feed",
    "prepare",
    "where",
    "order",
    "surrogate_key",
    "hierarchy",
    "dimension_keys",
    "partition_by",
    "keep_nulls",
}


@dataclass(frozen=True)
class ColumnSpec:
    """A silver table column's data type, source column, default value and rollup aggregation."""

    data_type: str
    source: str
    default: object = None
    agg: str | None = None

    @classmethod
    def parse(cls, table_name: str, name: str, entry: str | dict) -> "ColumnSpec":
        """Parse a column entry. A plain string is shorthand for the column's type."""
        entry = {"type": entry} if isinstance(entry, str) else entry
        validate_fields(
            f"{table_name}.{name}", entry, {"type"}, {"from", "default", "agg"}
        )
        if not re.fullmatch(r"decimal\(\d+,\d+\)", entry["type"]):
            validate_choice(
                f"the type of {table_name}.{name}",
                entry["type"],
                (*_PRIMITIVE_TYPES, "decimal(p,s)"),
            )
        if "agg" in entry:
            validate_choice(
                f"the aggregation of {table_name}.{name}", entry["agg"], AGGREGATIONS
            )
        return cls(
            entry["type"],
            entry.get("from", name),
            entry.get("default"),
            entry.get("agg"),
        )

    def read(self, input_type: str, blank_text: bool) -> Column:
        """Cast the source column to the declared type, parsing strings. Invalid values become null or the default."""
        is_string = input_type == "string"
        value = (
            parse_as(self.source, self.data_type)
            if is_string
            else col(self.source).try_cast(self.data_type)
        )
        default = (
            ""
            if self.default is None and blank_text and self.data_type == "string"
            else self.default
        )
        return (
            value
            if default is None
            else coalesce(value, lit(default).cast(self.data_type))
        )


@dataclass(frozen=True)
class TableSpec:
    """Spec for a dimension, fact or bridge table. The fields are documented at the top of specs/silver_tables.toml."""

    name: str
    table_type: str
    key: list[str]
    history: str
    columns: dict[str, ColumnSpec]
    order: list[str]
    reads: list[str] | None = None
    feed: str | None = None
    prepare: str | None = None
    where: str = "true"
    surrogate_key: str | None = None
    hierarchy: list[str] = field(default_factory=list)
    dimension_keys: dict[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    keep_nulls: bool = False

    @classmethod
    def parse(cls, table_type: str, name: str, entry: dict) -> "TableSpec":
        """Parse a table entry. Raises `SpecError` if it is invalid."""
        validate_choice(f"the table type of {name}", table_type, TABLE_TYPES)
        validate_fields(name, entry, {"key", "history", "columns"}, _OPTIONAL_FIELDS)
        validate_choice(f"the history of {name}", entry["history"], _HISTORY_MODES)
        columns = {
            column: ColumnSpec.parse(name, column, config)
            for column, config in entry["columns"].items()
        }
        default_order = (
            ["ingest_date", *ARRIVAL_ORDER]
            if entry["history"] in _MERGE_FUNCTIONS
            else list(ARRIVAL_ORDER)
        )
        spec = cls(
            name,
            table_type,
            **({"order": default_order} | entry | {"columns": columns}),
        )
        spec._check_consistency()
        return spec

    def _check_consistency(self) -> None:
        if bool(self.reads) == bool(self.feed):
            raise SpecError(f"{self.name} needs either reads or feed")
        if self.reads and len(self.reads) > 1 and not self.prepare:
            raise SpecError(f"{self.name} reads several inputs, so it needs prepare")
        if not self.key:
            raise SpecError(f"{self.name} has an empty key")
        if self.merges and not self.surrogate_key:
            raise SpecError(
                f"{self.name} has the history '{self.history}', so it needs surrogate_key"
            )
        for column in (
            *self.key,
            *self.hierarchy,
            *self.dimension_keys,
            *filter(None, [self.partition_by]),
        ):
            validate_choice(f"a column that {self.name} names", column, self.columns)

    @property
    def merges(self) -> bool:
        """Whether each load is merged into the stored table instead of triggering a full rebuild."""
        return self.history in _MERGE_FUNCTIONS

    @property
    def measures(self) -> dict[str, str]:
        """The declared aggregation for each measure column, keyed by column name."""
        return {name: column.agg for name, column in self.columns.items() if column.agg}

    @property
    def checks(self) -> list[Check]:
        """Data quality checks implied by the spec: key uniqueness and, as warnings, referential integrity."""
        foreign_key_checks = [
            Check(
                self.name,
                "relationships",
                (column,),
                "warning",
                parent=tuple(target.split(".")),
            )
            for column, target in self.dimension_keys.items()
        ]
        return [Check(self.name, "unique", tuple(self._identity)), *foreign_key_checks]

    def conform(self, prepared_df: DataFrame) -> DataFrame:
        """Conform the input to the declared schema plus ordering columns. Applies `where` and drops keyless rows."""
        input_types = dict(prepared_df.dtypes)
        needs_order = self.history != "as_is" or self.surrogate_key
        order_cols = [
            name for name in self.order if needs_order and name not in self.columns
        ]
        for source in (
            *[column.source for column in self.columns.values()],
            *order_cols,
        ):
            validate_choice(f"an input column of {self.name}", source, input_types)

        columns = [
            column.read(
                input_types[column.source],
                blank_text=not self.keep_nulls and name not in self.key,
            ).alias(name)
            for name, column in self.columns.items()
        ]
        df = prepared_df.filter(self.where).select(*columns, *order_cols)
        for name in self.key:
            is_string_dim_key = (
                self.table_type == "dim" and self.columns[name].data_type == "string"
            )
            df = df.filter(
                is_non_empty(name) if is_string_dim_key else col(name).isNotNull()
            )
        return df

    def build(
        self, prepared_df: DataFrame, stored_df: DataFrame | None = None
    ) -> DataFrame:
        """Build the rows to write from the prepared input and, if the table `merges`, the existing stored rows."""
        df = self.conform(prepared_df)
        if stored_df is not None:
            # Merge only the keys present in the incoming rows; copy all other stored rows unchanged.
            df = materialise(df)
            incoming_keys = materialise(df.select(*self.key).distinct())
            merged_df = self._apply_history(
                df, stored_df.join(incoming_keys, self.key, "left_semi")
            )
            merged_df = assign_surrogate_keys(
                merged_df, stored_df, self._numbered_by, self.surrogate_key
            )
            return self._in_table_order(
                merged_df.unionByName(
                    stored_df.join(incoming_keys, self.key, "left_anti")
                )
            )
        df = self._apply_history(df, None)
        if self.surrogate_key:
            df = assign_surrogate_keys(df, None, self._numbered_by, self.surrogate_key)
        return self._in_table_order(df)

    def build_unstored(self, prepared_df: DataFrame) -> DataFrame:
        """Build the table on the fly for a report when no stored table exists.

        Surrogate keys are only meaningful once persisted, so this skips the sort needed to assign them. The key
        column instead holds a struct of the values the rows would be numbered by, which sorts in the same order.
        """
        df = self._apply_history(self.conform(prepared_df), None)
        if self.surrogate_key:
            df = df.withColumn(self.surrogate_key, struct(*self._numbered_by))
        return self._in_table_order(df)

    @property
    def _identity(self) -> list[str]:
        return [*self.key, "valid_from"] if self.history == "versioned" else self.key

    @property
    def _numbered_by(self) -> list[str]:
        """Sort columns for assigning surrogate keys.

        Ordering by first arrival keeps keys stable across rebuilds. Merged tables preserve existing keys anyway.
        """
        return self._identity if self.merges else self.order

    def _apply_history(self, df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        if self.history == "keep_first":
            return earliest_per_key(df, self.key, self.order)
        if self.history == "overwrite":
            return (latest_values if self.surrogate_key else latest)(
                df, self.key, self.order
            )
        if self.merges:
            return _MERGE_FUNCTIONS[self.history](
                stored_df, df, self.key, self.order, self.surrogate_key
            )
        return df

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        key_cols = [*self._identity, *filter(None, [self.surrogate_key])]
        helper_cols = set(self.order) - set(self.columns)
        return df.select(
            *key_cols,
            *[name for name in df.columns if name not in (*key_cols, *helper_cols)],
        )
