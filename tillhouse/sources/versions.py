"""Table versioning and snapshot resolution.

Tables are never overwritten in place. Each write goes to a new directory ``<table>/version=<n>`` and
commits by writing a metadata file there. The latest metadata file defines the table, so readers see
either the old snapshot or the new one, and an interrupted write has no effect.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import default_setting
from tillhouse.sources import files

VERSION_PREFIX = "version="
METADATA_FILE = "_table.json"
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class TableSnapshot:
    """A table's schema and its data files or directories (``parts``), relative to ``root``.

    There is a single part unless rows were appended, or some partitions were overwritten while the
    rest remain in older versions. A snapshot with a ``basis`` represents an incremental job's state
    rather than a table; ``basis`` identifies the inputs that state was computed from.
    """

    root: str
    parts: list[str]
    schema: StructType
    partition_by: str | None = None
    basis: list[str] | None = None

    @property
    def paths(self) -> list[str]:
        return [f"{self.root}/{part}" for part in self.parts]

    @property
    def pattern(self) -> str:
        """A single path or glob pattern matching all parts."""
        return (
            self.paths[0]
            if len(self.parts) == 1
            else f"{self.root}/{{{','.join(self.parts)}}}"
        )

    def partitions(self, spark: SparkSession) -> list[str]:
        """List the partition directories of the latest version and those retained from older ones."""
        if not self.partition_by:
            raise ValueError(f"{self.root} is not partitioned")
        latest_path, *retained_paths = self.paths
        return (
            files.glob_paths(spark, f"{latest_path}/{self.partition_by}=*")
            + retained_paths
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(*self.paths)
        # Cap listing parallelism, or Spark would launch one task per partition directory.
        with default_setting(
            spark, LISTING_PARALLELISM_CONF, str(spark.sparkContext.defaultParallelism)
        ):
            df = reader.option("basePath", self.root).parquet(*self.paths)
        return df.select(*self.schema.names)


def new_version_path(spark: SparkSession, root: str) -> str:
    """Return the next version path under ``root``, after all versions, committed or not."""
    latest_path = next(
        files.iter_glob_reversed(spark, f"{root}/{VERSION_PREFIX}*"), "0"
    )
    return f"{root}/{VERSION_PREFIX}{int(latest_path.rpartition('=')[2]) + 1:08d}"


def make_current(
    spark: SparkSession, version_path: str, snapshot: TableSnapshot | None
) -> None:
    """Commit a version by writing its metadata file. A None snapshot marks the table as dropped."""
    metadata = snapshot and {
        "parts": snapshot.parts,
        "schema": snapshot.schema.jsonValue(),
        "partition_by": snapshot.partition_by,
        "basis": snapshot.basis,
    }
    files.write_text(spark, f"{version_path}/{METADATA_FILE}", json.dumps(metadata))


def get_current_snapshot(
    spark: SparkSession, root: str, default: TableSnapshot | None = None
) -> TableSnapshot | None:
    """Return the latest committed snapshot, None if dropped, or ``default`` if never committed."""
    for version_path in files.iter_glob_reversed(spark, f"{root}/{VERSION_PREFIX}*"):
        metadata_path = f"{version_path}/{METADATA_FILE}"
        if files.exists(spark, metadata_path) and (
            text := files.read_text(spark, metadata_path)
        ):
            metadata = json.loads(text)
            return metadata and TableSnapshot(
                root, **metadata | {"schema": StructType.fromJson(metadata["schema"])}
            )
    return default
