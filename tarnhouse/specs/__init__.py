"""Declarative TOML configuration: registries, table specs, data tests and export lists."""

import tomllib
from importlib import resources
from pathlib import Path


class SpecError(ValueError):
    """Raised when a spec entry is unknown, incomplete or inconsistent."""


def load_spec(packaged_name: str, path: str | None = None) -> dict:
    """Load the spec file at `path`, defaulting to the packaged file named `packaged_name`."""
    source = Path(path) if path else resources.files(__name__) / packaged_name
    return tomllib.loads(source.read_text(encoding="utf-8"))


def validate_fields(
    label: str, entry: dict, required: set[str], optional: set[str]
) -> None:
    """Raise `SpecError` if the entry lacks a required field or has an unknown one, which is usually a typo."""
    if missing := required - entry.keys():
        raise SpecError(f"{label} lacks {', '.join(sorted(missing))}")
    if unknown := entry.keys() - required - optional:
        raise SpecError(f"{label} has unknown fields: {', '.join(sorted(unknown))}")


def validate_choice(label: str, value: str, choices) -> None:
    """Raise `SpecError` if `value` is not one of `choices`."""
    if value not in choices:
        raise SpecError(
            f"{label} is '{value}', but must be one of: {', '.join(sorted(choices))}"
        )
