"""A landing zone that tests populate with raw Parquet files, one file at a time."""

import json
import os
from collections.abc import Iterable
from datetime import date, datetime
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnhouse.sources import raw

RAW_TABLES = [table for table in vars(raw).values() if isinstance(table, raw.RawTable)]


def corrupt_files(files: Iterable[str | Path]) -> None:
    """Overwrite one or more files with invalid bytes so that rereads fail, preserving size and timestamps."""
    paths = [Path(unquote(urlparse(str(file)).path)) for file in files]
    assert paths
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"?" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class LandingZone:
    """A source directory with an initially empty subdirectory for each raw table."""

    def __init__(self, folder: Path) -> None:
        self.dir = str(folder)
        self._numbers = count(1)
        for table in RAW_TABLES:
            Path(table.path(self.dir)).mkdir(parents=True)

    def add_file(self, table: raw.RawTable, arrow_table: pa.Table) -> Path:
        """Write a Parquet file. Modification times increase, so streams read files in the order they were added."""
        file_number = next(self._numbers)
        path = Path(table.path(self.dir)) / f"part-{file_number:05d}.parquet"
        pq.write_table(arrow_table, path)
        os.utime(path, (1_800_000_000 + file_number,) * 2)
        return path

    def add(self, table: raw.RawTable, *rows: dict, **shared) -> Path:
        """Write rows to a new file, using `shared` as default column values. Unspecified columns are null."""
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        return self.add_file(
            table, pa.Table.from_pylist([shared | row for row in rows], schema)
        )

    def add_history(self, table: raw.HistoryTable, *rows: dict, day: int = 1) -> None:
        """Write shop history records with an ingest date on the given day of June 2026."""
        self.add(
            table,
            *rows,
            brand="Acme",
            source_system="inhouse",
            ingest_date=date(2026, 6, day),
        )

    def add_feed(
        self,
        feed: str,
        *payloads: dict | str | None,
        day: int = 1,
        subject: str | None = None,
    ) -> Path:
        """Write feed records with increasing record IDs, ingested at noon on the given day of June 2026."""
        serialised_payloads = [
            json.dumps(payload) if isinstance(payload, dict) else payload
            for payload in payloads
        ]
        records = [
            {"record_id": next(self._numbers), "payload": payload}
            for payload in serialised_payloads
        ]
        return self.add(
            raw.FEED_RECORDS,
            *records,
            feed=feed,
            subject=subject,
            ingested_at=datetime(2026, 6, day, 12),
        )

    def copy(self, source_dir: str, *tables: raw.RawTable) -> None:
        """Copy the given tables from another source directory, defaulting to all raw tables."""
        for table in tables or RAW_TABLES:
            self.add_file(table, pq.read_table(table.path(source_dir)))
