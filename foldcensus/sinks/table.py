"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old rows before writing the new ones, and a retried append
creates duplicates. Here, every write goes to a new folder and is committed only once
``current.json`` references it. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldcensus.filesystem import (
    RetryPolicy,
    list_entries,
    exists,
    qualify_uri,
    read_bytes,
    remove_folder,
    write_bytes,
)
from foldcensus.operators.joins import skew_join
from foldcensus.operators.ranking import latest

BATCH_NO = "batch_no"


class Table:
    """A Parquet table at ``location``, optionally partitioned by low-cardinality, non-null columns.

    A write may pass a monotonically increasing ``batch_id``. It has no effect if that batch is
    already committed, so replaying a micro-batch after a restart does not create duplicates.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._data = f"{qualify_uri(location)}/_data"
        self._pointer = f"{qualify_uri(location)}/current.json"
        self._partition_by = list(partition_by)
        self._key: dict | None = None
        self._own_writes: set[str] = set()
        self._retired_writes: set[str] = set()

    def declare_key(self, keys: Sequence[str], order_by: str) -> None:
        """Set the deduplication key, which is saved with subsequent commits.

        Reads then return only the row with the greatest ``order_by`` value for each key.
        """
        self._key = {"keys": list(keys), "newest_by": order_by}

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist yet."""
        return self._state()["version"]

    def holds(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return self._state()["batch_id"] >= batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        state = self._state()
        df = self._read(state["folders"])
        return latest(df, **state["key"]).drop(BATCH_NO) if state.get("key") else df

    def read_newest(self) -> DataFrame:
        """Read the rows of the most recent write."""
        return self._read(self._newest_folders(1))

    def together_with(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the current rows, if the table exists."""
        return df.unionByName(self.read()) if self.version else df

    def lacking(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table (left anti join)."""
        if not self.version:
            return df
        return skew_join(df, self.read().select(*keys).distinct(), keys, "left_anti")

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        self._write(df, self._state()["folders"], batch_id)
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` and return its rows read back from storage."""
        return self._read(self._write(df, [], batch_id))

    def merge(self, df: DataFrame, delete_keys: DataFrame) -> DataFrame:
        """Delete the rows matching ``delete_keys``, insert ``df`` and return the new snapshot.

        ``delete_keys`` must contain distinct keys, including the partition columns. Partitions
        that it does not reference are neither read nor rewritten.
        """
        folders = self._state()["folders"]
        if not folders:
            return self.replace(df)
        partition_rows = delete_keys.select(*self._partition_by).distinct().collect()
        affected_partitions = {tuple(map(str, values)) for values in partition_rows}
        affected_folders = [
            name
            for name in folders
            if _parse_partition_values(name) in affected_partitions
        ]
        retained_df = self._read(affected_folders).join(
            delete_keys, delete_keys.columns, "left_anti"
        )
        self._write(df.unionByName(retained_df), affected_folders)
        return self.read()

    def compact(
        self, n_writes: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the last ``n_writes`` writes into one, applying ``transform`` to their rows."""
        latest_folders = self._newest_folders(n_writes)
        self._write(transform(self._read(latest_folders)), latest_folders)

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the current snapshot, for retention cleanup.

        Excludes the folder of any write that may still be in progress.
        """
        write_ids = sorted(
            entry.name for entry in list_entries(self._data) if entry.is_folder
        )
        state = self._state()
        active_ids = set(map(_parse_write_id, state["folders"]))
        pending_prefix = f"write={state['version'] + 1}-"
        unused_ids = (
            name
            for name in write_ids
            if name not in active_ids and not name.startswith(pending_prefix)
        )
        return [f"{self._data}/{name}" for name in unused_ids]

    def reclaim(self) -> None:
        """Delete folders written by this instance that were unreferenced as of the previous call.

        The interval between calls gives readers a grace period to finish with older snapshots.
        """
        while self._retired_writes:
            remove_folder(f"{self._data}/{self._retired_writes.pop()}")
        self._retired_writes = self._own_writes - set(
            map(_parse_write_id, self._state()["folders"])
        )
        self._own_writes -= self._retired_writes

    def _state(self) -> dict:
        if not exists(self._pointer):
            return {"version": 0, "batch_id": -1, "folders": []}
        return json.loads(read_bytes(self._pointer))

    def _newest_folders(self, n_writes: int) -> list[str]:
        folders = self._state()["folders"]
        latest_write_ids = list(dict.fromkeys(map(_parse_write_id, folders)))[
            -n_writes:
        ]
        return [name for name in folders if _parse_write_id(name) in latest_write_ids]

    def _read(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(read_bytes(self._pointer))["schema"])
        reader = self._spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{name}" for name in folders)).select(
            *schema.names
        )

    def _write(
        self, df: DataFrame, replaced_folders: list[str], batch_id: int | None = None
    ) -> list[str]:
        """Write ``df``, commit it in place of ``replaced_folders`` and return the new folders."""
        new_folders = [f"write={self.version + 1}-{uuid.uuid4().hex[:12]}"]
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        # Compute replayed batches too, because the stream commits its state during execution.
        df.write.parquet(
            f"{self._data}/{new_folders[0]}", partitionBy=self._partition_by
        )
        self._own_writes.update(new_folders)
        for _ in self._partition_by:
            new_folders = [
                f"{name}/{entry.name}"
                for name in new_folders
                for entry in list_entries(f"{self._data}/{name}")
                if entry.is_folder and "=" in entry.name
            ]
        state, superseded = self._state(), set(replaced_folders)
        if batch_id is None or batch_id > state["batch_id"]:
            state = {
                "version": state["version"] + 1,
                "batch_id": state["batch_id"] if batch_id is None else batch_id,
                "folders": [name for name in state["folders"] if name not in superseded]
                + new_folders,
                "schema": df.schema.jsonValue(),
                "key": self._key,
            }
            RetryPolicy().call(write_bytes, self._pointer, json.dumps(state).encode())
        return new_folders


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )
