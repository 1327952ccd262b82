"""Incremental reads of raw tables, using a bookmark to skip files that were already processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, unix_millis, when, xxhash64

from tarnhouse.sources.raw import RawTable


def read_since(
    spark: SparkSession, table: RawTable, source_dir: str, bookmark: dict | None
) -> tuple[DataFrame, dict]:
    """Return the rows from files newer than the bookmark, and the bookmark for the next run.

    A high-water mark alone would miss files moved in with an older modification time. The bookmark therefore also
    stores a digest of all files up to that mark, and a digest mismatch triggers a full reload.
    """
    # List files before reading them, so one that arrives in between is read twice rather than missed (at-least-once).
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.path(source_dir))
    )
    modified_at_ms = unix_millis("modificationTime")
    file_hash = xxhash64("path", "length", modified_at_ms)
    previous_watermark = bookmark["through"] if bookmark else None
    watermark, digest, processed_digest = files_df.agg(
        F.max(modified_at_ms),
        bit_xor(file_hash),
        bit_xor(when(modified_at_ms <= previous_watermark, file_hash)),
    ).first()

    df = table.read(spark, source_dir)
    if previous_watermark is not None and processed_digest == bookmark["digest"]:
        df = df.filter(
            unix_millis("_metadata.file_modification_time") > previous_watermark
        )
    return df, {"through": watermark, "digest": digest}
