"""Read files from drives or the inventory table as rows of `volume`, `object_key`, `content` and `modified_at`."""

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnhouse.functions.rules import matches_any_glob
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.scratch import materialise
from tarnhouse.sources.shipping import ship_library

# Volume name of the object store in the inventory table; all other volumes are drives.
STORE_VOLUME = "store"

_FILE_KEY_FIELDS = {"volume": pa.string(), "object_key": pa.string()}
_LISTING_SCHEMA = pa.schema(
    _FILE_KEY_FIELDS | {"root": pa.string(), "modified_at": pa.timestamp("us")}
)
_CONTENT_SCHEMA = pa.schema(
    _FILE_KEY_FIELDS | {"content": pa.binary(), "modified_at": pa.timestamp("us")}
)


def get_inventory_files(inventory_df: DataFrame) -> DataFrame:
    """Return the drive files in the inventory table that have a non-null body."""
    drive_files_df = inventory_df.filter(
        (col("volume") != STORE_VOLUME) & col("body").isNotNull()
    )
    return drive_files_df.select(
        "volume",
        "object_key",
        col("body").cast("binary").alias("content"),
        "modified_at",
    )


def scan_drives(
    spark: SparkSession, drives: Mapping[str, str], patterns: Sequence[str]
) -> DataFrame:
    """Read the files that match glob patterns such as 'receipts/*.md' under each drive's root directory.

    A root must be a path mounted on all executors or a URI supported by PyArrow. Executors list and read the files
    directly, because Spark's file sources skip empty files and those whose names start with '.' or '_'.
    """
    roots = {
        volume: root if "://" in root else str(Path(root).absolute())
        for volume, root in drives.items()
    }
    directories = {
        (volume, root, posixpath.dirname(pattern))
        for volume, root in roots.items()
        for pattern in patterns
    }
    directories_df = create_literal_df(
        spark, sorted(directories), "volume string, root string, folder string"
    )
    ship_library(spark)
    listing_df = directories_df.mapInArrow(
        _list_files,
        "volume string, object_key string, root string, modified_at timestamp_ntz",
    )
    matched_df = materialise(
        listing_df.filter(matches_any_glob("object_key", patterns))
    )
    repartitioned_df = matched_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "volume", "object_key"
    )
    return repartitioned_df.mapInArrow(
        _read,
        "volume string, object_key string, content binary, modified_at timestamp_ntz",
    )


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for directory in (row for batch in batches for row in batch.to_pylist()):
        file_system, root = fs.FileSystem.from_uri(directory["root"])
        entries = file_system.get_file_info(
            fs.FileSelector(
                posixpath.join(root, directory["folder"]), allow_not_found=True
            )
        )
        file_rows = [
            directory
            | {
                "object_key": posixpath.join(directory["folder"], entry.base_name),
                "modified_at": entry.mtime,
            }
            for entry in entries
            if entry.is_file
        ]
        yield pa.RecordBatch.from_pylist(file_rows, _LISTING_SCHEMA)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_file_system = cache(fs.FileSystem.from_uri)
    for file in (row for batch in batches for row in batch.to_pylist()):
        file_system, root = get_file_system(file["root"])
        with file_system.open_input_file(
            posixpath.join(root, file["object_key"])
        ) as stream:
            yield pa.RecordBatch.from_pylist(
                [file | {"content": stream.read()}], _CONTENT_SCHEMA
            )
