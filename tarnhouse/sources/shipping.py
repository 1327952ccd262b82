"""Distribute this library to the executors so that it is importable even if it is not installed there."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from tarnhouse.sources import files
from tarnhouse.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and distribute them to all current and future executors, once per application.

    Skipped if the library runs from an archive, since spark-submit has already distributed that archive.
    """
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_folder(spark, 'library')}/tarnhouse-modules.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.to_uri(spark, path))
        _shipped_app_ids.add(app_id)
