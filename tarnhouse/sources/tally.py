"""Collect metrics during a write with Spark observations, avoiding a separate pass over the data."""

import time
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

# Metrics arrive through Spark's listener event queue, normally within milliseconds of the action completing.
_METRICS_TIMEOUT_SECONDS = 10


class Tally:
    """Collects named aggregates observed at one or more points in a query plan."""

    def __init__(self) -> None:
        self._watched: list[tuple[Observation, DataFrame, list[Column]]] = []

    def watch(self, df: DataFrame, /, **aggregates: Column) -> DataFrame:
        """Return `df` with the aggregates attached. The first action computes them and must read every row."""
        if not aggregates:
            return df
        observation = Observation()
        metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        self._watched.append((observation, df, metrics))
        return df.observe(observation, *metrics)

    def totals(self) -> dict:
        """Return all aggregates by name, recomputing any that were not observed. Call this after the action."""
        totals = {}
        for observation, df, metrics in self._watched:
            totals |= (
                _get_observed_metrics(observation) or df.agg(*metrics).first().asDict()
            )
        return totals


def _get_observed_metrics(observation: Observation) -> dict:
    """Return the metrics, or an empty dict if Spark pruned that part of the plan or dropped the event under load."""
    deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
    with suppress(Py4JJavaError):
        while time.monotonic() < deadline:
            if observation._jo.future().isCompleted():
                return observation.get
            time.sleep(0.005)
    return {}
