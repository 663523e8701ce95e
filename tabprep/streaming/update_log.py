"""Tables that micro-batches keep up to date: a snapshot of the table and the batches since.

Reading the table costs the snapshot and fewer than ``compact_every`` batches, however long the stream has run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.sources.io import delete_folder, list_folders, path_exists, write_marker, write_table

BATCH = "_batch"
COMPLETE = "complete"


class UpdateLog:
    """The latest row for each key among the rows that a stream has logged.

    A log belongs to one stream and its checkpoint. Each batch, and each snapshot, has a folder of its own that counts once
    its marker is there. The marker is written last: what a stopped run has left half written is never read, and a batch that
    runs again counts once. A new snapshot takes the place of everything before it in one step, with its marker.

    What a snapshot has replaced is deleted one snapshot later, so that reads under way can finish. That holds for folders
    made through this object; those of earlier runs stay.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 20):
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every
        self._made: list[tuple[int, str]] = []

    def merged(self, rows: DataFrame) -> DataFrame:
        """One row for each key, from rows that name their batch."""
        cols = [c for c in rows.columns if c != BATCH and c not in self.keys]
        latest = F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "_r.*")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Logs a batch, unless it has been logged already, and writes a snapshot when one is due."""
        spark = batch.sparkSession
        snapshot, batches = self._parts(spark)
        if batch_id > snapshot[0] and batch_id not in batches:
            self._write(batch, "batches", batch_id)
        if batch_id - snapshot[0] >= self.compact_every:
            self._write(self.merged(self._rows(spark)), "snapshots", batch_id)
            self._delete_until(spark, snapshot[0])

    def current(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The table as of the last whole batch. ``schema`` is that of a table without any."""
        rows = self._rows(spark)
        return spark.createDataFrame([], schema) if rows is None else self.merged(rows)

    def _rows(self, spark: SparkSession) -> DataFrame | None:
        (_, snapshot), batches = self._parts(spark)
        folders = [f for f in (snapshot, *batches.values()) if f]
        return spark.read.parquet(*(f"{f}/rows" for f in folders)) if folders else None

    def _parts(self, spark: SparkSession) -> tuple[tuple[int, str | None], dict[int, str]]:
        """The newest snapshot with the last batch in it, and the folder of each batch since."""
        snapshot = next(self._complete(spark, "snapshots", -1), (-1, None))
        return snapshot, dict(self._complete(spark, "batches", snapshot[0]))

    def _complete(self, spark: SparkSession, kind: str, after: int) -> Iterator[tuple[int, str]]:
        """Whole folders of batches after ``after``, the newest first."""
        numbered = [(int(f.rpartition("/")[2].partition("-")[0]), f) for f in list_folders(spark, f"{self.path}/{kind}")]
        return ((n, f) for n, f in sorted(numbered, reverse=True) if n > after and path_exists(spark, f"{f}/{COMPLETE}"))

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        folder = f"{self.path}/{kind}/{batch_id}-{os.urandom(4).hex()}"
        write_table(rows.withColumn(BATCH, F.lit(batch_id).cast("long")), f"{folder}/rows")
        write_marker(rows.sparkSession, f"{folder}/{COMPLETE}")
        self._made.append((batch_id, folder))

    def _delete_until(self, spark: SparkSession, previous: int) -> None:
        """Deletes what the snapshot before the newest had replaced: its batches and all earlier snapshots."""
        old = lambda n, f: n < previous or (n == previous and "/batches/" in f[len(self.path):])
        for n, folder in self._made:
            if old(n, folder):
                delete_folder(spark, folder)
        self._made = [(n, f) for n, f in self._made if not old(n, f)]


class SumLog(UpdateLog):
    """The sums for each key over all logged rows. Keys whose sums are all 0 are left out."""

    def merged(self, rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c != BATCH and c not in self.keys]
        sums = rows.groupBy(*self.keys).agg(*(F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in cols))
        return sums.where(" OR ".join(f"`{c}` <> 0" for c in cols))
