"""DuckDB SQL equivalents of this package's column expressions, used to build expected results in tests."""

OPEN_END_DATE = "DATE '9999-12-31'"


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses an ISO date with an optional time as a timestamp."""
    pattern = r"^(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?)(Z|\+\d\d:\d\d)?$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS TIMESTAMP)"


def parse_date_sql(text: str) -> str:
    """Return SQL that parses an ISO date with an optional time as a date."""
    return f"CAST({parse_timestamp_sql(text)} AS DATE)"


def parse_day_first_date_sql(text: str) -> str:
    """Return SQL that parses a `dd/MM/yyyy` string as a date."""
    return rf"IF(regexp_full_match({text}, '\d\d/\d\d/\d{{4}}'), try_strptime({text}, '%d/%m/%Y')::DATE, NULL)"


def date_key(day: str) -> str:
    """Return SQL that converts a date to an integer in yyyyMMdd format."""
    return f"CAST(strftime({day}, '%Y%m%d') AS INT)"


def number(text: str, data_type: str = "DOUBLE") -> str:
    """Return SQL that parses a number with an optional minus sign and decimal point."""
    return rf"IF(regexp_full_match({text}, '-?\d+(\.\d+)?'), TRY_CAST({text} AS {data_type}), NULL)"


def parse_integer_sql(text: str) -> str:
    """Return SQL that parses an integer with an optional minus sign."""
    return rf"IF(regexp_full_match({text}, '-?\d+'), TRY_CAST({text} AS INT), NULL)"


def parse_boolean_sql(text: str) -> str:
    """Return SQL that parses common boolean strings, ignoring case."""
    return f"""CASE WHEN lower({text}) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower({text}) IN ('false', 'f', 'no', 'n', '0') THEN false END"""


def trim_sql(text: str) -> str:
    """Return SQL that trims leading and trailing spaces, tabs and line breaks. Null becomes ''."""
    return f"coalesce(trim({text}, ' ' || chr(9) || chr(10) || chr(13)), '')"


def record_hash_sql(values: list[str]) -> str:
    """Return SQL for the MD5 of the values joined by '|', treating nulls as ''."""
    return (
        "md5("
        + " || '|' || ".join(
            f"coalesce(CAST({value} AS VARCHAR), '')" for value in values
        )
        + ")"
    )


def ratio_sql(numerator: str, denominator: str, digits: int = 2, per: int = 1) -> str:
    """Return SQL for a quotient rounded half away from zero, using integer arithmetic."""
    dividend = f"(CAST(({numerator}) * 100 AS HUGEINT) * {per * 10**digits})"
    divisor = f"nullif(CAST(({denominator}) * 100 AS HUGEINT), 0)"
    rounded = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"(CAST(sign({dividend}) * sign({divisor}) * ({rounded}) AS DOUBLE) / {10**digits})"


def mean(value: str, digits: int = 2, over: str = "") -> str:
    """Return SQL for the mean over a group or window, rounded like `ratio_sql`."""
    return ratio_sql(f"sum({value}) {over}", f"count({value}) {over}", digits)


def is_valid_position_sql(latitude: str, longitude: str) -> str:
    """Return SQL that checks that both coordinates are in range and non-zero (0 means missing)."""
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND {latitude} <> 0 AND {longitude} <> 0)"


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the great-circle distance between two points, in kilometers."""
    return f"""(2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def json_object_sql(text: str) -> str:
    """Return SQL that casts a well-formed JSON object to JSON and anything else to null."""
    return f"IF(json_type(TRY_CAST({text} AS JSON)) = 'OBJECT', TRY_CAST({text} AS JSON), NULL)"


def readable(*feeds: str) -> str:
    """Return a subquery of the feeds' parseable records, with the payload as `j` and ingestion order as `arrival`."""
    return f"""(SELECT *, CAST(ingested_at AS DATE) AS ingest_date, {json_object_sql("payload")} AS j,
            row_number() OVER (ORDER BY ingested_at, record_id) AS arrival
        FROM feed_records WHERE feed IN {list(feeds)} AND j IS NOT NULL)"""


def json_string_sql(path: str, document: str = "j") -> str:
    """Return SQL that extracts the string at a JSON path. Null becomes ''."""
    return f"coalesce({document} ->> '$.{path}', '')"


def json_value_sql(path: str, data_type: str = "VARCHAR", document: str = "j") -> str:
    """Return SQL that extracts the value at a JSON path and casts it to `data_type`."""
    return f"TRY_CAST({document} ->> '$.{path}' AS {data_type})"
