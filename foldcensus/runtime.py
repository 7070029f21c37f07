"""Helpers for shared temporary storage, checkpointing and task parallelism."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_COPIES_PROPERTY = "foldcensus.copies"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _is_direct_child(uri: str, folder: str) -> bool:
    """Return whether a full URI is a direct child of ``folder``, which may be a relative path."""
    path, expected_parent = (
        PurePosixPath(urlparse(location).path or "/") for location in (uri, folder)
    )
    return str(path.parent).endswith(str(expected_parent))


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``.

    A cluster must name storage that outlives its executors. Only a single-machine session without
    the setting gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and _is_direct_child(current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="foldcensus-"))
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage, without creating the folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def copies_in(spark: SparkSession, folder: str) -> Iterator[None]:
    """Redirect this thread's :func:`materialize` output to a :func:`new_temp_folder` path."""
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(_COPIES_PROPERTY)
    sc.setLocalProperty(_COPIES_PROPERTY, f"{PurePosixPath(folder).name}/")
    try:
        yield
    finally:
        sc.setLocalProperty(_COPIES_PROPERTY, previous_value)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to temporary Parquet files on shared storage and read them back.

    Unlike :func:`checkpoint`, this allows column pruning and lets joins be planned from the actual
    data size; a checkpoint inherits the size estimate of its source plan. On a mounted file system
    the files are deleted when this process exits.
    """
    parent_prefix = (
        rows.sparkSession.sparkContext.getLocalProperty(_COPIES_PROPERTY) or ""
    )
    folder = new_temp_folder(rows.sparkSession, f"{parent_prefix}rows")
    rows.write.parquet(folder, partitionBy=list(partition_by))
    if folder.startswith("file:"):
        atexit.register(shutil.rmtree, folder.removeprefix("file:"), ignore_errors=True)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even before all executors have registered."""
    n_cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return n_cores
    return max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def compute_task_count(
    spark: SparkSession, total_size: float, size_per_task: float
) -> int:
    """Return enough tasks to saturate the cluster and limit each to about ``size_per_task``."""
    return max(get_parallelism(spark), math.ceil(total_size / size_per_task))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint before expensive work, only if it would leave cores idle."""
    n_tasks = get_parallelism(df.sparkSession)
    return df.repartition(n_tasks) if df.rdd.getNumPartitions() < n_tasks else df


def checkpoint_if_small(df: DataFrame) -> DataFrame:
    """Repartition and checkpoint a scan of at most one split per task; return larger ones as is."""
    n_tasks = get_parallelism(df.sparkSession)
    return (
        checkpoint(df.repartition(n_tasks))
        if df.rdd.getNumPartitions() <= n_tasks
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_local_properties(action)) for action in actions]
        return [future.result() for future in futures]


def map_rows(
    rows: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType | str,
    rows_at_once: int = 128,
) -> DataFrame:
    """Stream each partition through ``func``, for work that blocks on file I/O or subprocesses.

    A row may contain an entire file, so only ``rows_at_once`` rows are converted to Python objects
    at a time. Output keys not in ``schema`` are dropped, and missing keys become null.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, batch.num_rows, rows_at_once)
            for row in batch.slice(start, rows_at_once).to_pylist()
        )
        for output_rows in batched(func(input_rows), rows_at_once):
            yield pa.RecordBatch.from_pylist(list(output_rows), schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)
