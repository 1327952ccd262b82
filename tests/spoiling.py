"""Generate a deliberately dirty copy of the sample tables. All injected values are synthetic test data."""

import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tarnhouse.sources import raw
from tests.landing import RAW_TABLES, LandingZone

# Loader-populated columns are never corrupted, and tables with loader-assigned row IDs get no duplicates.
_RELIABLE_COLUMNS = {
    *("brand", "source_system", "platform", "feed", "point_id", "object_key", "volume"),
    *(
        "ingest_date",
        "date_nk",
        "snapshot_date",
        "ingested_at",
        "modified_at",
        "record_id",
        "response_id",
        "line_no",
    ),
    "assessment_id",
}
_NO_DUPLICATE_TABLES = (
    *(
        raw.BRANDS,
        raw.WEATHER_RESPONSES,
        raw.COMPANY_REGISTER,
        raw.FEED_RECORDS,
        raw.STORED_FILES,
    ),
    *(
        raw.SPECIES_ASSESSMENTS,
        raw.MERCHANT_PROFILES,
        raw.TRADE_ROUTES,
        raw.ROUTE_DELIVERIES,
    ),
)

_EDGE_CASE_VALUES = {
    str: [
        "",
        " ",
        "\t x\n",
        "é😀",
        "a|b",
        "0",
        "007",
        "1.005",
        "-2.5",
        "1e3",
        "TRUE",
        "2026-02-30",
        "2026-03-08T02:30",
    ],
    Decimal: [
        Decimal("0.00"),
        Decimal("0.50"),
        Decimal("-2.50"),
        Decimal("99999999.99"),
    ],
    int: [0, -1, 8],
    float: [0.0, -89.9, 179.99, 500.0],
    list: [[]],
}


def land_dirty_data(
    landing: LandingZone, source_dir: str, corruption_rate: float = 0.08
) -> None:
    """Copy the tables in `source_dir` to the landing zone, injecting duplicate rows, nulls and edge-case values.

    Values are replaced with probability `corruption_rate`, including those inside JSON payloads.
    """
    rng = random.Random(0)

    def corrupt_value(value):
        if rng.random() < corruption_rate:
            return rng.choice([None, None, *_EDGE_CASE_VALUES.get(type(value), [])])
        if isinstance(value, dict):
            return {key: corrupt_value(item) for key, item in value.items()}
        return (
            [corrupt_value(item) for item in value]
            if isinstance(value, list)
            else value
        )

    def corrupt_cell(column, value):
        if column in _RELIABLE_COLUMNS:
            return value
        try:
            return (
                json.dumps(corrupt_value(json.loads(value)))
                if column == "payload"
                else corrupt_value(value)
            )
        except (TypeError, ValueError):
            return value

    for table in RAW_TABLES:
        original = pq.read_table(table.path(source_dir))
        rows = [
            {name: corrupt_cell(name, value) for name, value in row.items()}
            for row in original.to_pylist()
        ]
        if table not in _NO_DUPLICATE_TABLES:
            rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        landing.add_file(table, pa.Table.from_pylist(rows, original.schema))
