"""The registry of raw tables."""

from typing import NamedTuple

from tarnhouse.specs import validate_fields, load_spec


class CatalogEntry(NamedTuple):
    """A raw table to register in the catalog."""

    schema: str
    schema_comment: str
    name: str
    comment: str
    location: str


def load_catalog_entries(
    source_dir: str, spec_path: str | None = None
) -> list[CatalogEntry]:
    """Load entries from `spec_path` or the packaged registry, resolving table locations under `source_dir`."""
    entries = []
    for schema, section in load_spec("catalog.toml", spec_path).items():
        validate_fields(f"the schema {schema}", section, {"comment", "tables"}, set())
        for name, comment in section["tables"].items():
            entries.append(
                CatalogEntry(
                    schema,
                    section["comment"],
                    name,
                    comment,
                    f"{source_dir}/{name}.parquet",
                )
            )
    return entries
