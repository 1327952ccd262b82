"""Compare each SQL-expressible job with its reference SQL, on data with nulls, malformed values and duplicates.

The same results are validated against each job's published schema and unique key.
"""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tarnhouse.jobs import JOBS
from tarnhouse.plans.audit import expected_sql as audit
from tarnhouse.plans.explore import expected_sql as explore
from tarnhouse.plans.marketing import expected_sql as marketing
from tarnhouse.plans.opendata import expected_sql as silver
from tarnhouse.plans.opendata.ingest import expected_sql as bronze
from tarnhouse.plans.opendata.reports import expected_sql as reports
from tarnhouse.plans.retail import expected_sql as retail
from tarnhouse.plans.warehouse import expected_sql as warehouse
from tarnhouse.streaming import expected_sql as streaming
from tests.comparing import assert_matches_sql

EXPECTED_SQL = {
    name: getattr(module, name.upper())
    for module in (
        retail,
        marketing,
        warehouse,
        bronze,
        silver,
        reports,
        audit,
        explore,
        streaming,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}
PUBLISHED_SCHEMAS = tomllib.loads(
    Path(__file__).with_name("published_shapes.toml").read_text()
)


@pytest.fixture(scope="module")
def results(request, spark, spoiled_tables):
    """Yield a future for each selected job's result. On tables this small, jobs run faster concurrently."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(JOBS[job], spark, spoiled_tables)
        for job in dict.fromkeys(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_reference_sql(results, spoiled_tables, job):
    assert_matches_sql(results[job].result(), EXPECTED_SQL[job], spoiled_tables)


@pytest.mark.parametrize("job", PUBLISHED_SCHEMAS)
def test_job_matches_published_schema_and_unique_key(results, job):
    result_df = results[job].result()
    contract = PUBLISHED_SCHEMAS[job]
    expected_schema = StructType.fromDDL(contract["columns"])
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    if "key" in contract:
        keys = result_df.select(contract["key"]).collect()
        assert len(set(keys)) == len(keys)


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert JOBS.keys() - EXPECTED_SQL.keys() == {
        "approx_monthly_audience",
        "session_conversion_model",
        "hash_chain_verify",
    }
