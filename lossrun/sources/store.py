"""Versioned Parquet tables that remain readable if a job is interrupted.

Each write creates a new numbered version of the table and commits it with a small marker file.
Readers only see the latest committed version. A rerun therefore replaces a table atomically,
partial writes are never read, and a job can overwrite a table that it is reading.

After a commit, the previous version is retired. It is deleted if this application wrote it. Versions
from earlier applications are only marked as retired and left to the storage retention policy.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossrun.files import SharedPath
from lossrun.runtime import (
    run_in_parallel,
    create_local_df,
    scan_parquet,
    get_shared_dir,
)

COMMIT_MARKER = "_complete.json"
RETIRED_MARKER = "_retired"

_written_by_this_process: set[str] = set()

logger = logging.getLogger(__name__)


class Store:
    """Versioned storage for named tables and models under a root directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Use ``root``, defaulting to a new directory under the cluster's shared directory."""
        if root is None:
            root = f"{get_shared_dir(spark)}/lossrun-output-{uuid.uuid4().hex}"
            logger.info("no output folder given; writing to %s", root)
        self.spark = spark
        self.root = str(root).rstrip("/")

    def child(self, name: str) -> Store:
        """Return a store rooted at the given subdirectory."""
        return Store(self.spark, f"{self.root}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the committed tables directly under the root."""
        return list(self._newest_versions("*"))

    def has(self, name: str) -> bool:
        return bool(self._newest_versions(name))

    def location(self, name: str) -> str:
        """Return the path of the latest committed version."""
        versions = self._newest_versions(name)
        if not versions:
            raise FileNotFoundError(f"{self.root} holds no complete {name}")
        return versions[name]

    def publish(
        self, name: str, write_fn: Callable[[str], None], metadata: str = "{}"
    ) -> str:
        """Write a new version with ``write_fn``, commit it and return its path."""
        version_dirs = SharedPath(self.spark, f"{self.root}/{name}").matches("v[0-9]*")
        next_version = (
            int(version_dirs[-1].removeprefix("v")) + 1 if version_dirs else 1
        )
        path = f"{self.root}/{name}/v{next_version:06d}"
        write_fn(path)
        SharedPath(self.spark, f"{path}/{COMMIT_MARKER}").write_text(metadata)
        _written_by_this_process.add(path)
        self.retire(name, keep=path)
        return path

    def retire(self, name: str, keep: str | None = None) -> None:
        """Retire all committed versions of a table except the one at path ``keep``."""
        for path in {path for _, path in self._complete_versions(name)} - {keep}:
            SharedPath(self.spark, f"{path}/{RETIRED_MARKER}").write_text("")
            if path in _written_by_this_process:
                _written_by_this_process.discard(path)
                SharedPath(self.spark, path).remove()

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        return self._scan(
            self.publish(name, writer.parquet, df.schema.json()), df.schema
        )

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def write_table(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        written_dfs = run_in_parallel(
            self.spark, [partial(write_table, name) for name in builders]
        )
        return dict(zip(builders, written_dfs))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        path = self.location(name)
        schema_json = SharedPath(self.spark, f"{path}/{COMMIT_MARKER}").read_text()
        return self._scan(path, StructType.fromJson(json.loads(schema_json)))

    def append_batch(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write a batch to an append-only table. Replaying a committed batch ID is a no-op."""
        batch_name = f"{name}/batch-{batch_id:09d}"
        if not self.has(batch_name):
            self.write(batch_name, df)

    def read_batches(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all committed batches of an append-only table."""
        paths = self._newest_versions(f"{name}/batch-*").values()
        return (
            scan_parquet(self.spark, schema, *paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _newest_versions(self, pattern: str) -> dict[str, str]:
        return dict(self._complete_versions(pattern))

    def _complete_versions(self, pattern: str) -> list[tuple[str, str]]:
        """Return the table name and path of each committed, non-retired version, oldest first."""
        marker_paths = SharedPath(self.spark, self.root).matches(
            f"{pattern}/v[0-9]*/_*"
        )
        parts = [marker_path.rsplit("/", 2) for marker_path in marker_paths]
        retired = {
            (name, version)
            for name, version, marker in parts
            if marker == RETIRED_MARKER
        }
        return [
            (name, f"{self.root}/{name}/{version}")
            for name, version, marker in parts
            if marker == COMMIT_MARKER and (name, version) not in retired
        ]

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        df = scan_parquet(self.spark, schema, path)
        return df if df.columns == schema.names else df.select(schema.names)
