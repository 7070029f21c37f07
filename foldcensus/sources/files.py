"""Distributed listing and reading of folders with very many small files.

Spark's file sources hold the whole listing in one process, skip empty files and re-encode file
names. Empty inputs must still be validated, so listing and reading run in executor tasks instead.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, timestamp_micros
from pyspark.sql.types import BinaryType, StructField, StructType

from foldcensus.filesystem import (
    DATASET_PLACEHOLDER,
    RetryPolicy,
    format_dataset_folder,
    dataset_of,
    list_entries,
    get_entry,
    qualify_uri,
    read_bytes,
)
from foldcensus.functions.names import is_hidden
from foldcensus.keys import CONTINUED, path_to_key
from foldcensus.runtime import map_rows, materialize, compute_task_count

LOOKUPS_PER_TASK = 50_000

_FOLDERS_PER_TASK = 100
_FILES_PER_TASK = 5000
# Page size of an object store list request.
_ENTRIES_PER_REQUEST = 1000
_WALK_SCHEMA = (
    "organism string, path string, key string, is_folder boolean, size_bytes bigint, "
    "modified_micros bigint"
)


def create_datasets_df(spark: SparkSession, organisms: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one row per distinct ``organism`` label."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(sorted(set(organisms))).cast("array<string>")).alias("organism")
    )


def _list_dataset_paths(parent: str, prefix: str = "") -> Iterator[str]:
    for entry in list_entries(f"{parent}/{prefix}"):
        if entry.is_folder and entry.name.startswith(CONTINUED):
            yield from _list_dataset_paths(parent, f"{prefix}{entry.name}/")
        elif entry.is_folder:
            yield prefix + entry.name


def discover_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Discover datasets from existing folders. ``folder`` must end in ``/{organism}``."""
    parent, _, last_segment = qualify_uri(folder).rpartition("/")
    if last_segment != DATASET_PLACEHOLDER:
        raise ValueError(
            f"name the datasets, since {folder} does not end in {DATASET_PLACEHOLDER}"
        )
    return create_datasets_df(spark, map(dataset_of, _list_dataset_paths(parent)))


def _list_children(
    template: str, max_lookups: int, folders: Iterable[dict]
) -> Iterator[dict]:
    for folder in folders:
        root = format_dataset_folder(template, folder["organism"])
        parent = folder.get("path", root)
        for entry in list_entries(f"{parent}/", max_lookups):
            path = f"{parent}/{entry.name}"
            yield {
                **folder,
                "path": path,
                "key": path_to_key(path[len(root) + 1 :]),
                **entry._asdict(),
            }


def _walk_folders(
    template: str, n_requests: float, max_lookups: int, folders: Iterable[dict]
) -> Iterator[dict]:
    """List all ``folders``, recursing into subfolders within a budget of ``n_requests``.

    Yields the files found and any subfolders that have not been listed yet.
    """
    pending_folders = []

    def iter_folders_to_list() -> Iterator[dict]:
        nonlocal n_requests
        yield from folders
        while pending_folders and n_requests > 0:
            n_requests -= 1
            yield pending_folders.pop()

    for row in _list_children(template, max_lookups, iter_folders_to_list()):
        n_requests -= 1 / _ENTRIES_PER_REQUEST
        if row["is_folder"] and len(pending_folders) < n_requests:
            pending_folders.append(row)
        else:
            yield row
    yield from pending_folders


def _stat_files(files: Iterable[dict]) -> Iterator[dict]:
    """Add each file's size and modification time, skipping files deleted since the listing."""
    return (
        file | entry._asdict() for file in files if (entry := get_entry(file["path"]))
    )


def list_files(
    datasets: DataFrame, folder: str, lookups_per_task: int = LOOKUPS_PER_TASK
) -> DataFrame:
    """Recursively list each dataset's folder, substituting its label for ``{organism}``.

    Returns ``organism, path, key, size_bytes, modified_at``, where ``key`` is relative to the
    folder. Each task recurses for a bounded number of requests, and any remaining subfolders are
    repartitioned for the next round. For a mounted folder with more than ``lookups_per_task``
    files, one task streams the names and the metadata lookups are distributed across tasks.

    The listing is materialized so that it stays stable while new files arrive, and so that Spark
    does not estimate its size from the small ``datasets`` input and broadcast it.
    """
    walk_partition = partial(
        _walk_folders, qualify_uri(folder), _FOLDERS_PER_TASK, lookups_per_task
    )
    needs_stat = ~col("is_folder") & col("size_bytes").isNull()
    counts = count_if("is_folder").alias("folders"), count_if(needs_stat).alias("bare")
    listings, n_to_stat = [], 0
    folders = datasets.select("organism")
    n_folders = datasets.count()
    while n_folders or not listings:
        n_tasks = min(
            compute_task_count(datasets.sparkSession, n_folders, _FOLDERS_PER_TASK),
            n_folders or 1,
        )
        entries = map_rows(
            folders.repartition(n_tasks), walk_partition, _WALK_SCHEMA, 4096
        )
        observation = Observation()
        listings.append(materialize(entries.observe(observation, *counts)))
        folders = listings[-1].filter("is_folder").select("organism", "path")
        n_folders = observation.get["folders"]
        n_to_stat = n_to_stat + observation.get["bare"]
    files = reduce(DataFrame.union, listings).filter(~col("is_folder"))
    if n_to_stat:
        n_tasks = compute_task_count(datasets.sparkSession, n_to_stat, lookups_per_task)
        files_to_stat = files.filter(needs_stat).repartition(n_tasks, "path")
        files_with_metadata = materialize(
            map_rows(files_to_stat, _stat_files, _WALK_SCHEMA, 4096)
        )
        files = files.filter(~needs_stat).union(files_with_metadata)
    modified_at = timestamp_micros("modified_micros").alias("modified_at")
    return files.select("organism", "path", "key", "size_bytes", modified_at)


def with_content(listing: DataFrame, retry: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Add a binary ``content`` column by reading each ``path`` in a materialized listing."""

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield {**row, "content": retry.call(read_bytes, row["path"])}

    schema = StructType([*listing.schema.fields, StructField("content", BinaryType())])
    n_tasks = compute_task_count(listing.sparkSession, listing.count(), _FILES_PER_TASK)
    return map_rows(listing.repartition(n_tasks, "path"), read_partition, schema)


def read_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Read non-hidden files under ``folder`` ending in ``suffix`` as text, one row per file."""
    key = col("key")
    listing = list_files(create_datasets_df(spark, [""]), folder).drop("organism")
    files = with_content(listing.filter(key.endswith(suffix) & ~is_hidden(key)))
    return files.withColumn("content", col("content").cast("string"))
