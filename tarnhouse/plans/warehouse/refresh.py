"""Refresh a single warehouse model and run its data quality checks."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from tarnhouse.operators.checks import (
    TESTS,
    Check,
    build_row_failure_counts,
    run_checks,
)
from tarnhouse.plans.model import Model, StoredModel
from tarnhouse.plans.run import Run
from tarnhouse.sources import raw
from tarnhouse.sources.tally import Tally
from tarnhouse.specs import SpecError, validate_choice, validate_fields, load_spec

_REQUIRED_SETTINGS = {
    "accepted_range": {"at_least"},
    "coverage": {"at_least"},
    "accepted_values": {"values", "listed_in"},
    "relationships": {"listed_in"},
}


def load_checks(
    suites: Collection[str] | None = None, spec_path: str | None = None
) -> list[Check]:
    """Load the checks for the given suites (all by default) from `spec_path` or the packaged spec."""
    spec = load_spec("warehouse_tests.toml", spec_path)
    for suite in suites or ():
        validate_choice("the test suite", suite, spec)
    return [
        _parse_check(model_name, entry)
        for suite in suites or spec
        for model_name, entries in spec[suite].items()
        for entry in entries
    ]


def _parse_check(model_name: str, entry: dict) -> Check:
    label = f"a test of {model_name}"
    validate_fields(
        label, entry, {"test", "on"}, {"severity", "at_least", "values", "listed_in"}
    )
    validate_choice(label, entry["test"], TESTS)
    severity = entry.get("severity", "error")
    validate_choice(f"the severity of {label}", severity, ("error", "warning"))
    if (required := _REQUIRED_SETTINGS.get(entry["test"])) and required.isdisjoint(
        entry
    ):
        raise SpecError(f"{label} lacks {' or '.join(sorted(required))}")
    return Check(
        model_name,
        entry["test"],
        columns=(entry["on"],) if isinstance(entry["on"], str) else tuple(entry["on"]),
        severity=severity,
        at_least=entry.get("at_least"),
        values=tuple(entry["values"]) if "values" in entry else None,
        parent=tuple(entry["listed_in"].split(".")) if "listed_in" in entry else None,
    )


def register_raw_view(run: Run, model: Model) -> DataFrame:
    """Register a raw-layer model as the temporary view `rdl_<name>` and return its DataFrame."""
    df = run.rows(model)
    df.createOrReplaceTempView(f"rdl_{model.name}")
    return df


def store_and_count_failures(
    run: Run, model: StoredModel, checks: Sequence[Check]
) -> dict[Check, int]:
    """Write a model and return failure counts for the checks that could be evaluated during the write."""
    metrics = Tally()
    model_checks = [check for check in checks if check.model == model.name]
    metric_names = {check: f"test_{index}" for index, check in enumerate(model_checks)}

    def observe_failures(df: DataFrame) -> DataFrame:
        return metrics.watch(
            df,
            **{
                metric_names[check]: count
                for check, count in build_row_failure_counts(
                    model_checks, df.schema
                ).items()
            },
        )

    run.store(model, observe_failures)
    totals = metrics.totals()
    return {
        check: totals[name] for check, name in metric_names.items() if name in totals
    }


def refresh_model(run: Run, model: StoredModel) -> DataFrame:
    """Overwrite a model's table, run its checks and return the refreshed DataFrame.

    Results are logged and saved to the `<model>_tests` manifest. Checks that depend on another model or only verify
    a mart's grain are deferred to the daily build. Row-level checks are evaluated during the write.
    """
    checks = [
        check
        for check in load_checks(["core", "continuity"])
        if check.model == model.name and check.test != "relationships"
    ]
    failure_counts = store_and_count_failures(run, model, checks)

    dfs_by_name = {model.name: model.read(run.lake)}
    if any(check.parent for check in checks):
        dfs_by_name[raw.BRANDS.name] = run.rows(raw.BRANDS)
    if results := run_checks(checks, dfs_by_name, failure_counts):
        run.lake.write_manifest(
            f"{model.name}_tests", results=[result._asdict() for result in results]
        )
    return dfs_by_name[model.name]
