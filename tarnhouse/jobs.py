"""Registry of jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tarnhouse.plans.audit import jobs as audit
from tarnhouse.plans.explore import jobs as explore
from tarnhouse.plans.marketing import jobs as marketing
from tarnhouse.plans.opendata.jobs import bronze, gold, silver
from tarnhouse.plans.retail import jobs as retail
from tarnhouse.plans.warehouse import jobs as warehouse
from tarnhouse.streaming import flights, sales, sessions, transfers, weather

Job = Callable[..., DataFrame]

_BATCH_MODULES = (retail, marketing, warehouse, bronze, silver, gold, audit, explore)
_STREAMING_MODULES = (weather, flights, sessions, sales, transfers)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the modules that take `spark` and `source_dir` first, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


JOBS = discover_jobs(*_BATCH_MODULES, *_STREAMING_MODULES)
