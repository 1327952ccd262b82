"""The data lake that jobs write tables, manifests and JSON documents to."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, struct, to_json

from tarnhouse.functions.json_text import JSON_WRITE_OPTIONS
from tarnhouse.sources import catalog, files
from tarnhouse.sources.scratch import create_scratch_folder
from tarnhouse.sources.tables import Snapshot, Table

log = logging.getLogger(__name__)


class Lake:
    """Per-run handle to a data lake. Without a `root`, this is a dry run in a temporary lake deleted on exit."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.is_trial = root is None
        self.root = files.qualify_path(
            spark, root or create_scratch_folder(spark, "lake")
        )
        self.run_time = datetime.now(UTC).replace(tzinfo=None)
        self.run_id = f"{self.run_time:%Y%m%dT%H%M%S%f}Z"

    def table(
        self,
        relative_path: str,
        partition_by: str | None = None,
        clustered: bool = False,
    ) -> Table:
        """The table in a folder of the lake, such as 'odl/fact_orders'."""
        return Table(
            self.spark, f"{self.root}/{relative_path}", partition_by, clustered
        )

    def table_folders(self) -> list[str]:
        """Return the paths of all tables, relative to the lake root."""
        snapshot_dirs = files.glob_paths(
            self.spark, f"{self.root}/{{*/*,odl/*/*}}/_snapshots"
        )
        return [
            path.removeprefix(f"{self.root}/").removesuffix("/_snapshots")
            for path in snapshot_dirs
        ]

    def name_in_catalog(self, schema: str, name: str, snapshot: Snapshot) -> None:
        """Register the view `schema.name` over the snapshot of the table just overwritten at <schema>/<name>.

        A dry run only registers it in an in-memory catalog, so it cannot redirect other users' queries.
        """
        if (
            self.is_trial
            and self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        ):
            return
        (data_dir,) = snapshot.folders
        catalog.create_schema(self.spark, schema, f"{self.root}/{schema}")
        catalog.create_parquet_view(
            self.spark, schema, name, f"{self.root}/{schema}/{name}/{data_dir}"
        )

    def write_manifest(self, name: str, **metadata) -> None:
        """Write this run's manifest for a source or table to manifests/<name>/<date>/."""
        manifest = {
            "manifest_id": f"{name.upper()}-{self.run_id}",
            "source": name,
            "run_time": self.run_time,
            **metadata,
        }
        path = (
            f"{self.root}/manifests/{name}/{datetime.now(UTC):%Y-%m-%d/%H%M%S%f}.json"
        )
        files.write_json(self.spark, path, manifest)
        log.info("%s: %s", name, metadata)

    def latest_manifest(self, name: str) -> dict | None:
        """Return the latest manifest for a source or table, or None if there is none."""
        path = files.find_last_match(
            self.spark, f"{self.root}/manifests/{name}/*/*.json"
        )
        return files.read_json(self.spark, path) if path else None

    def write_documents(
        self, relative_path: str, documents_df: DataFrame, *partition_by: str
    ) -> None:
        """Write rows as JSON Lines to <relative_path>/run=<run id>/, for consumers that do not read Parquet.

        `document_id` is a content hash, used to skip documents already written by an earlier run.
        """
        path = f"{self.root}/{relative_path}"
        documents_df = documents_df.withColumn(
            "document_id", md5(to_json(struct("*"), JSON_WRITE_OPTIONS))
        )
        if files.exists(self.spark, path):
            existing_ids_df = self.spark.read.json(
                path, "document_id string", recursiveFileLookup=True
            )
            documents_df = documents_df.join(
                existing_ids_df, "document_id", "left_anti"
            )
        documents_df.write.options(**JSON_WRITE_OPTIONS).partitionBy(
            *partition_by
        ).json(f"{path}/run={self.run_id}")
