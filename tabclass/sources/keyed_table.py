"""Merge-on-read upserts on plain Parquet folders.

Rewriting a large table for every small batch would dominate a stream's cost. A table is therefore
a `snapshot` folder plus one `upsert` folder per later batch, written without reading existing
data; version conflicts are resolved at read time. Accumulated upserts are compacted into one
`merged` folder, and the snapshot is rewritten only when the changes are large relative to it.

A folder is visible only once its commit marker exists, so partial writes are never read.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, struct
from pyspark.sql.types import StructType

from tabclass.functions.columns import column
from tabclass.operators.joins import is_broadcastable, lookup
from tabclass.runtime import size_in_bytes, stored
from tabclass.sources import files

REMOVED = "_removed"
_VERSION_ORDER = "_seniority"
_COMMIT_MARKER = "_COMMITTED"


def get_latest_versions(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version.

    Partial aggregation runs before the shuffle, so keys with many versions do not cause skew.
    """
    values = struct(*[column(name) for name in df.columns if name not in key_columns])
    latest_df = df.groupBy(*key_columns).agg(
        max_by(values, struct(*version_columns)).alias("_latest")
    )
    return latest_df.select(*key_columns, "_latest.*").select(*map(column, df.columns))


def with_null_version(
    df: DataFrame, updates_df: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Add null version columns, typed as in `updates_df`, so that any update takes precedence."""
    version_types = {name: updates_df.schema[name].dataType for name in version_columns}
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in version_types.items()}
    )


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet-backed table that keeps the row with the highest `version` for each `key`.

    A null version is older than any other. A change with `_removed` set to true is a tombstone:
    it deletes its key and stops older versions from restoring it. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    version: tuple[str, ...]
    max_pending_upserts: int = 16
    max_change_share: float = 0.25

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Read the current rows. The snapshot is not shuffled as long as the changes are small."""
        return self._resolved(self._live_folders()).filter(~col(REMOVED)).drop(REMOVED)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, whose keys must be unique."""
        self._commit(df, "snapshot", self._live_folders())

    def newer(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change per key, excluding those no newer than the stored version.

        When few keys have changed, the table is filtered to those keys during the scan.
        """
        latest_df = stored(get_latest_versions(changes_df, self.key, self.version))
        folders = self._live_folders()
        if not folders:
            return latest_df
        key = struct(*self.key)
        version = struct(*self.version)
        # Parquet statistics let the filter skip the rows that were never updated.
        existing_df = (
            self._scan(folders)
            .filter(col(self.version[0]).isNotNull())
            .select(key.alias("_key"), version.alias("_version"))
        )
        incoming_df = latest_df.select(key.alias("_key"), version.alias("_offered"))
        stale_keys_df = (
            lookup(existing_df, incoming_df, ["_key"])
            .filter("_offered <= _version")
            .select("_key")
        )
        return latest_df.join(stored(stale_keys_df), key == col("_key"), "left_anti")

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert, update or delete rows by key. Duplicate and stale changes have no effect."""
        folders = self._live_folders()
        latest_df = get_latest_versions(changes_df, self.key, self.version)
        self._commit(latest_df, "upsert" if folders else "snapshot", folders)
        if len(folders) >= self.max_pending_upserts:
            self.compact()

    def compact(self) -> None:
        """Compact the changes into one folder, or into a new snapshot if they are large."""
        folders = self._live_folders()
        if len(folders) < 2:
            return
        snapshot_df = self._scan(folders[:1])
        changes_df = self._scan(folders[1:])
        if size_in_bytes(changes_df) > self.max_change_share * size_in_bytes(
            snapshot_df
        ):
            self._commit(self._resolved(folders), "snapshot", folders)
        else:
            self._commit(self._settled(folders[1:]), "merged", folders)

    def superseded_folders(self) -> list[str]:
        """List committed folders that new readers do not need, for a retention job to expire."""
        live = self._live_folders()
        committed = files.list_folders_with_marker(
            self.spark, self.path, _COMMIT_MARKER
        )
        return [f"{self.path}/{name}" for name in committed if name not in live]

    def _live_folders(self) -> list[str]:
        """List the latest snapshot, then the later change folders not superseded by compaction."""
        live: list[str] = []
        for name in reversed(files.list_names(self.spark, self.path)):
            is_compacted = (
                live and live[0].endswith("merged") and not name.endswith("snapshot")
            )
            if not is_compacted and files.exists(
                self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"
            ):
                live.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return live

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = json.loads(
            files.read_text(self.spark, f"{self.path}/{folders[0]}/{_COMMIT_MARKER}")
        )
        paths = [f"{self.path}/{name}" for name in folders]
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def _resolved(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        snapshot_df = self._scan(folders[:1])
        if len(folders) == 1:
            return snapshot_df
        changed_keys_df = self._scan(folders[1:]).select(*self.key)
        if is_broadcastable(changed_keys_df):
            changed_keys_df = broadcast(changed_keys_df)
        unchanged_df = snapshot_df.join(changed_keys_df, list(self.key), "left_anti")
        # Any change supersedes an unversioned row, and Parquet statistics let the scan skip those.
        versioned_df = snapshot_df.filter(col(self.version[0]).isNotNull())
        matched_df = versioned_df.join(changed_keys_df, list(self.key), "left_semi")
        current_df = unchanged_df.unionByName(self._settled(folders[1:], matched_df))
        return current_df.select(*map(column, snapshot_df.columns))

    def _settled(self, folders: Sequence[str], *base_dfs: DataFrame) -> DataFrame:
        """Return the highest version of each key, breaking ties by earliest commit."""
        dfs = [*base_dfs, *(self._scan([name]) for name in folders)]
        ranked_dfs = [
            df.withColumn(_VERSION_ORDER, lit(-index)) for index, df in enumerate(dfs)
        ]
        combined_df = reduce(DataFrame.unionByName, ranked_dfs)
        return get_latest_versions(
            combined_df, self.key, (*self.version, _VERSION_ORDER)
        ).drop(_VERSION_ORDER)

    def _commit(
        self, df: DataFrame, commit_type: str, live_folders: Sequence[str]
    ) -> None:
        if REMOVED not in df.columns:
            df = df.withColumn(REMOVED, lit(False))
        commit_id = int(live_folders[-1].split("-")[0]) + 1 if live_folders else 0
        folder = f"{self.path}/{commit_id:012d}-{commit_type}"
        df.write.parquet(folder, mode="overwrite")
        files.write_text_atomically(
            self.spark, f"{folder}/{_COMMIT_MARKER}", df.schema.json()
        )
