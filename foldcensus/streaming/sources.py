"""Streaming sources that read stored tables incrementally or replay their history."""

import math
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, unix_micros

from foldcensus.filesystem import list_entries
from foldcensus.plans.folders import Folders
from foldcensus.runtime import materialize, get_parallelism
from foldcensus.sources.tables import SCHEMAS
from foldcensus.streaming.job import StreamJob

_BATCH_BYTES_PER_TASK = 256 << 20
# The external tool takes seconds per structure file, so those micro-batches are much smaller.
_TOOL_BYTES_PER_TASK = 16 << 20
_SAMPLES_PER_FILE = 2_000_000


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream ``{data_dir}/{name}.parquet`` in size-limited micro-batches, oldest files first."""
    bytes_per_task = (
        _TOOL_BYTES_PER_TASK if name == "structure_files" else _BATCH_BYTES_PER_TASK
    )
    reader = spark.readStream.schema(SCHEMAS[name])
    limited_reader = reader.option(
        "maxBytesPerTrigger", bytes_per_task * get_parallelism(spark)
    )
    # Use a glob, because the file stream source only accepts a plain path if it is a directory.
    return limited_reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _get_undelivered_samples(samples: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return samples not yet in the inbox, with ``received_at`` no earlier than the inbox's latest.

    A sample may be stored after others that were received later. The job treats it as arriving
    now, and applies its usual late-data rule.
    """
    [max_received_micros] = delivered.agg(unix_micros(F.max("received_at"))).first()
    originals = delivered.withColumn("received_at", col("first_received_at"))
    arrival_time = greatest(
        "received_at", timestamp_micros(lit(max_received_micros).cast("long"))
    )
    return samples.exceptAll(originals).withColumn("received_at", arrival_time)


def _write_to_inbox(samples: DataFrame, n_files: int, inbox: str) -> None:
    """Write the samples in one pass, as files whose modification times follow ``received_at``.

    The file stream source reads files by modification time. They are moved into the inbox in the
    same order, so an interrupted write leaves it complete up to some timestamp.
    """
    spark = samples.sparkSession
    staging_dir = f"{inbox}-staging/{uuid.uuid4().hex}"
    samples.repartitionByRange(n_files, "received_at", "instance").write.parquet(
        staging_dir
    )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(inbox).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    fs.mkdirs(hadoop_path(inbox))
    latest_mtime_ms = max(
        (entry.modified_micros // 1000 for entry in list_entries(inbox)), default=0
    )
    part_files = (
        entry.name
        for entry in list_entries(staging_dir)
        if entry.name.startswith("part-")
    )
    sorted_files = sorted(part_files, key=lambda name: int(name.split("-")[1]))
    for mtime_ms, name in enumerate(
        sorted_files, max(latest_mtime_ms + 1, time.time_ns() // 10**6)
    ):
        fs.setTimes(hadoop_path(staging_dir, name), mtime_ms, -1)
        if not fs.rename(hadoop_path(staging_dir, name), hadoop_path(inbox, name)):
            raise OSError(f"cannot deliver {name} to {inbox}")


def replay_samples(
    samples: DataFrame,
    folders: Folders,
    build_job: Callable[[DataFrame, Folders], StreamJob],
    min_slices: int = 2,
) -> DataFrame:
    """Replay stored samples through a streaming job in arrival order and return its result.

    A table's files are unordered, but a job that evicts old state needs ordered input. The samples
    are therefore written to the job's inbox as consecutive files of equal size, which a single run
    consumes in micro-batches. Later replays only write the samples missing from the inbox.
    """
    spark = samples.sparkSession
    inbox = f"{folders.tables}/inboxes/{build_job.__name__}"
    pending = samples.withColumn("first_received_at", col("received_at"))
    is_first_run = not any(list_entries(inbox))
    if not is_first_run:
        pending = materialize(
            _get_undelivered_samples(
                pending, spark.read.schema(pending.schema).parquet(inbox)
            )
        )
    n_rows = pending.count()
    files_per_trigger = get_parallelism(spark)
    # On the first run, write even an empty batch so that the job creates its tables.
    if n_rows or is_first_run:
        _write_to_inbox(
            pending,
            max(min_slices * files_per_trigger, math.ceil(n_rows / _SAMPLES_PER_FILE)),
            inbox,
        )
    reader = spark.readStream.schema(samples.schema).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return build_job(reader.parquet(inbox), folders).catch_up()
