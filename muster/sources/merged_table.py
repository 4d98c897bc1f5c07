"""A merge-on-read Parquet table with idempotent batch upserts that can be safely interrupted at any point.

Each batch is written to its own folder, which becomes visible only once the write completes, so retrying a batch
never duplicates it. Reads merge the latest snapshot with all later batches. The cost of an upsert therefore scales
with the batch rather than the table. The same holds for key lookups if the table is clustered by those keys.

Folders written by this run are deleted once two snapshots have superseded them. Superseded folders from earlier runs
are no longer read either, but are left to the storage retention policy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from muster.operators.ordering import latest
from muster.sources.clustered import (
    BUCKET_COLUMN,
    build_pushdown_filter,
    write_clustered,
)
from muster.workspace import (
    list_child_names,
    exists,
    is_write_complete,
    remove_owned_folder,
    create_small_dataframe,
    write_table,
)

BATCHES_PER_SNAPSHOT = 32

MergeFunction = Callable[[DataFrame], DataFrame]


def keep_latest_by_key(keys: Sequence[str], order: Sequence[str]) -> MergeFunction:
    """Return a merge function that deduplicates by ``keys``, keeping the row with the greatest ``order`` values."""
    return partial(latest, keys=keys, order=order)


def sum_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


def append_only(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the merge function for tables whose keys never repeat."""
    return rows


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table at ``path``. ``merge`` reduces the rows of any number of batches to one row per key.

    ``cluster_by`` lists the key columns used for lookups with ``read(only=...)``.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge: MergeFunction = append_only
    cluster_by: Sequence[str] = ()
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT
    _own_folders: set[str] = field(default_factory=set, init=False)

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as batch ``batch_id`` unless it is already committed, and return the stored batch."""
        batch_df = self._write_once(rows, batch_id, "batch")
        if len(self._folders()) > self.batches_per_snapshot:
            self.replace(self.read(before=batch_id + 1), batch_id)
        return batch_df

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as the full table snapshot as of ``batch_id`` unless one exists, and return the snapshot."""
        snapshot_df = self._write_once(rows, batch_id, "snapshot")
        # A retry of this batch still needs the previous version of the table.
        retained_folders = {
            *self._folders(before=batch_id),
            self._folder(batch_id, "batch"),
            *self._folders(),
        }
        for folder in self._own_folders - retained_folders:
            remove_owned_folder(self.spark, folder)
            self._own_folders.remove(folder)
        return snapshot_df

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a given batch. ``only`` filters it to the listed keys."""
        folders = self._folders(before)
        if not folders:
            return self.merge(create_small_dataframe(self.spark, [], self.schema))
        df = self.spark.read.schema(self.schema).parquet(*folders)
        if only is None:
            return self.merge(df)
        if self.cluster_by:
            bucketed_reader = self.spark.read.schema(
                StructType(list(df.schema)).add(BUCKET_COLUMN, "integer")
            )
            df = (
                bucketed_reader.parquet(*folders)
                .filter(build_pushdown_filter(only, self.cluster_by))
                .drop(BUCKET_COLUMN)
            )
        return self.merge(df.join(only, only.columns, "left_semi"))

    def next_batch(self) -> int:
        return max(self._entries(), default=(-1,))[0] + 1

    def _folder(self, batch_id: int, kind: str) -> str:
        return f"{self.path}/{batch_id:010d}-{kind}"

    def _write_once(self, rows: DataFrame, batch_id: int, kind: str) -> DataFrame:
        folder = self._folder(batch_id, kind)
        if not is_write_complete(self.spark, folder):
            if not exists(self.spark, folder):
                self._own_folders.add(folder)
            if self.cluster_by:
                write_clustered(rows, self.cluster_by, folder)
            else:
                write_table(rows, folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def _entries(self) -> list[tuple[int, str]]:
        name_parts = (
            name.partition("-") for name in list_child_names(self.spark, self.path)
        )
        return [
            (int(batch_id), kind)
            for batch_id, _, kind in name_parts
            if kind in ("batch", "snapshot")
        ]

    def _folders(self, before: int | None = None) -> list[str]:
        folders = []
        for batch_id, kind in sorted(self._entries(), reverse=True):
            if (before is None or batch_id < before) and is_write_complete(
                self.spark, self._folder(batch_id, kind)
            ):
                folders.append(self._folder(batch_id, kind))
                if kind == "snapshot":
                    break
        return folders
