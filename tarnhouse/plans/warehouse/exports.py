"""Plain Parquet exports organised by layer, model and date, for consumers that do not use the lake's table format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tarnhouse.plans.model import Model
from tarnhouse.plans.warehouse.layers import get_model
from tarnhouse.sources import files
from tarnhouse.specs import validate_fields, load_spec


@dataclass(frozen=True)
class ExportSpec:
    """A model to export, with its row filter and the columns to exclude."""

    layer: str
    model: Model
    condition: str
    withheld: tuple[str, ...]

    def select(self, df: DataFrame) -> DataFrame:
        """Apply the row filter and drop the excluded columns."""
        return df.filter(self.condition).drop(*self.withheld)


def load_export_specs(spec_path: str | None = None) -> list[ExportSpec]:
    """Load the export specs from `spec_path`, or from the packaged file by default."""
    spec = load_spec("warehouse_exports.toml", spec_path)
    validate_fields("the export list", spec, {"exports", "personal_columns"}, set())
    export_specs = []
    for entry in spec["exports"]:
        validate_fields(
            "an export", entry, {"layer", "model"}, {"filter", "contains_pii"}
        )
        pii_cols = tuple(spec["personal_columns"]) if entry.get("contains_pii") else ()
        export_specs.append(
            ExportSpec(
                entry["layer"],
                get_model(entry["model"]),
                entry.get("filter") or "true",
                pii_cols,
            )
        )
    return export_specs


def write_export(df: DataFrame, export_dir: str, folder: str) -> DataFrame:
    """Write `df` as Parquet to `folder` under `export_dir`, and return the data read back from it.

    The output is staged under `_drafts` and moved into place once complete. Any previous export for the same date is
    archived under `_superseded`.
    """
    spark = df.sparkSession
    version = files.generate_unique_name()
    target_path = f"{export_dir}/{folder}"
    staging_path = f"{export_dir}/_drafts/{version}"
    df.write.parquet(staging_path)
    if files.exists(spark, target_path):
        files.move(spark, target_path, f"{export_dir}/_superseded/{folder}/{version}")
    files.move(spark, staging_path, target_path)
    return spark.read.parquet(target_path)
