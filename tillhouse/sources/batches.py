"""Parquet tables written in numbered batches, for streaming and incremental jobs.

Each batch attempt writes to a new directory. It becomes visible once Spark writes the ``_SUCCESS``
marker, and then supersedes earlier attempts. A batch reads only the state left by earlier batches,
so retrying it after an interruption is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tillhouse.operators.joins import (
    join_null_safe,
    materialize_unless_small,
    union_all,
)
from tillhouse.sources import files
from tillhouse.sources.readers import literal_rows
from tillhouse.sources.scratch import materialize


class _Batch(NamedTuple):
    number: int
    is_snapshot: bool
    path: str


class _BatchedTable:
    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return max((batch.number + 1 for batch in self._batches()), default=0)

    def _batches(self, before: int | None = None) -> list[_Batch]:
        batches = {}
        for marker in files.glob_paths(self.spark, f"{self.folder}/*/_SUCCESS"):
            path = marker.removesuffix("/_SUCCESS")
            batch_id, _, kind = path.rsplit("/", 1)[1].split("-")
            batches[batch_id] = _Batch(int(batch_id), kind == "snapshot", path)
        return [
            batch
            for batch in batches.values()
            if before is None or batch.number < before
        ]

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return literal_rows(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, batch_id: int, kind: str = "rows") -> DataFrame:
        """Conform ``df`` to the table schema and write it as a new batch attempt."""
        batch_prefix = f"{self.folder}/{batch_id:010d}"
        attempt = len(files.glob_paths(self.spark, f"{batch_prefix}-*")) + 1
        path = f"{batch_prefix}-{attempt:04d}-{kind}"
        writer = df.to(self.schema).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return self._scan(path)


class AppendTable(_BatchedTable):
    """An append-only table written in batches."""

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those from batches with an ID lower than ``before``."""
        return self._scan(*(batch.path for batch in self._batches(before)))

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame over the written files."""
        return self._write(df, batch_id)


class UpsertTable(_BatchedTable):
    """A merge-on-read table with one row per key, updated by batch upserts.

    Each batch writes only a delta, which readers merge with the latest snapshot. Every
    ``snapshot_every``-th batch writes a full snapshot instead, to limit read amplification.
    """

    snapshot_every = 16

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, folder, schema)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in keys]

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table state, or its state prior to batch ``before``."""
        snapshot_paths, delta_batches = [], []
        for batch in self._batches(before):
            if batch.is_snapshot:
                snapshot_paths, delta_batches = [batch.path], []
            else:
                delta_batches.append(batch)
        if not delta_batches:
            return self._scan(*snapshot_paths)
        deltas_df = union_all(
            self._scan(batch.path).withColumn("batch_no", lit(batch.number))
            for batch in delta_batches
        )
        latest_values = max_by(struct(*self.values), "batch_no").alias("newest")
        updates_df = (
            deltas_df.groupBy(*self.keys)
            .agg(latest_values)
            .select(*self.keys, "newest.*")
        )
        return self._overlay(self._scan(*snapshot_paths), updates_df)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        if batch_id % self.snapshot_every:
            self._write(df, batch_id)
        elif batch_id == 0:
            self._write(df, batch_id, "snapshot")
        else:
            # Materialize first: the merge reads the updates twice, and a stateful batch must run once.
            updates_df = materialize(df.to(self.schema))
            self._write(
                self._overlay(self.read(batch_id), updates_df), batch_id, "snapshot"
            )

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add ``increments_df``, which has one row per key, to the stored values for those keys."""
        if batch_id > 0:
            increments_df = materialize_unless_small(increments_df)
            matched_df = join_null_safe(
                self.read(batch_id), increments_df, self.keys, "left_semi"
            )
            sum_exprs = [F.sum(name).alias(name) for name in self.values]
            increments_df = (
                matched_df.unionByName(increments_df)
                .groupBy(*self.keys)
                .agg(*sum_exprs)
            )
        self.upsert(increments_df, batch_id)

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return join_null_safe(base_df, updates_df, self.keys, "left_anti").unionByName(
            updates_df
        )
