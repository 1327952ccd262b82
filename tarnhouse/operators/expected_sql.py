"""DuckDB SQL equivalents of the data quality checks, used to build the expected results of the test reports."""

from collections.abc import Iterable, Mapping

from tarnhouse.operators.checks import Check


def check_results_sql(checks: Iterable[Check], model_queries: Mapping[str, str]) -> str:
    """Build a query that returns one result row per check, given the SQL query for each model."""
    return " UNION ALL ".join(
        _check_result_sql(check, model_queries) for check in checks
    )


def _check_result_sql(check: Check, model_queries: Mapping[str, str]) -> str:
    subquery = f"({model_queries[check.model]})"
    columns = ", ".join(check.columns)
    allowed_values = check.values
    if check.parent:
        allowed_values = f"(SELECT {check.parent[1]} AS listed FROM ({model_queries[check.parent[0]]}) WHERE listed IS NOT NULL)"
    failure_count_sql = {
        "unique": f"""SELECT count(*) FROM (SELECT {columns} FROM {subquery}
            WHERE {" OR ".join(f"{name} IS NOT NULL" for name in check.columns)} GROUP BY ALL HAVING count(*) > 1)""",
        "not_null": f"SELECT count(*) FROM {subquery} WHERE {columns} IS NULL",
        "accepted_range": f"SELECT count(*) FROM {subquery} WHERE {columns} < {check.at_least}",
        "accepted_values": f"SELECT count(*) FROM {subquery} WHERE {columns} NOT IN {allowed_values}",
        "relationships": f"SELECT count({columns}) FROM {subquery} WHERE {columns} NOT IN {allowed_values}",
        "no_gaps": f"SELECT coalesce(max({columns}) - min({columns}) + 1 - count(DISTINCT {columns}), 0) FROM {subquery}",
        "coverage": f"SELECT greatest({check.at_least} - count(DISTINCT {columns}), 0) FROM {subquery}",
    }[check.test]
    return f"""SELECT '{check.model}' AS model, '{check.test}' AS test, '{columns}' AS column_name,
        '{check.severity}' AS severity, failures, IF(failures = 0, 'pass', 'fail') AS status
    FROM ({failure_count_sql}) AS counted(failures)"""
