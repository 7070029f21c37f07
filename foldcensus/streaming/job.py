"""Shared helpers for running streaming queries and writing their results idempotently."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from foldcensus.operators.ranking import latest
from foldcensus.plans.folders import Folders
from foldcensus.runtime import get_parallelism
from foldcensus.sinks.table import BATCH_NO, Table

_WRITES_PER_COMPACTION = 100
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A callable that takes trigger options as keyword arguments and starts a streaming query.
QueryStarter = Callable[..., StreamingQuery]


@dataclass(frozen=True)
class StreamJob:
    """A job's streaming queries, plus a ``result`` callable that reads their current output."""

    writers: Sequence[QueryStarter]
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all input available since the last run, then stop and return the result."""
        self._run(availableNow=True)
        return self.result()

    def follow(self, interval: str = "15 seconds") -> None:
        """Process new input every ``interval``, until a query fails or is stopped."""
        self._run(processingTime=interval)

    def _run(self, **trigger_options) -> None:
        queries = []
        try:
            for start_query in self.writers:
                queries.append(start_query(**trigger_options))
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()


def make_foreach_batch_starter(
    stream: DataFrame,
    folders: Folders,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> QueryStarter:
    """Return a starter for an update-mode ``foreachBatch`` query that calls ``process_batch``.

    The last batch may be replayed after a restart, so ``process_batch`` must use the batch ID to
    make its writes idempotent.
    """
    spark = stream.sparkSession

    def start_query(**trigger_options) -> StreamingQuery:
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
        )
        # The number of state partitions is fixed when a query first starts and adaptive query
        # execution never adjusts it, so set it to the cluster's parallelism here.
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, get_parallelism(spark))
        try:
            return writer.start(
                checkpointLocation=f"{folders.tables}/checkpoints/{name}"
            )
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    return start_query


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch ID as the ``batch_no`` column."""
    return rows.withColumn(BATCH_NO, lit(batch_id).cast("long"))


def append_batch(
    table: Table,
    rows: DataFrame,
    batch_id: int,
    shrink: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    writes_per_compaction: int = _WRITES_PER_COMPACTION,
) -> None:
    """Append a batch idempotently and periodically compact the most recent writes.

    This keeps the file count low and rewrites each row at most once, however long the stream runs.
    """
    table.append(rows, batch_id)
    if (batch_id + 1) % writes_per_compaction == 0:
        table.compact(writes_per_compaction, shrink)
        table.reclaim()


def overwrite_for_batch(table: Table, rows: DataFrame, batch_id: int) -> DataFrame:
    """Overwrite a small table once per batch and clean up its old versions."""
    current = table.replace(rows, batch_id)
    table.reclaim()
    return current


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table for data with too many keys to rewrite on every batch.

    Upserts are append-only, and all readers of the table see the latest row for each key.
    """

    table: Table
    keys: Sequence[str]
    newest_by: str = BATCH_NO
    writes_per_compaction: int = _WRITES_PER_COMPACTION

    def __post_init__(self) -> None:
        self.table.declare_key(self.keys, self.newest_by)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one batch of rows."""
        rows = with_batch_id(rows, batch_id)
        append_batch(
            self.table, rows, batch_id, self._current, self.writes_per_compaction
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.table.read()

    def _current(self, rows: DataFrame) -> DataFrame:
        return latest(rows, self.keys, self.newest_by)


@dataclass(frozen=True)
class RunningTotals:
    """A small table of running sums per key, updated exactly once per batch."""

    table: Table
    keys: Sequence[str]

    def add(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch of deltas and return all totals with the ``batch_no`` of their last update."""
        sums = [
            F.sum(name).alias(name) for name in deltas.columns if name not in self.keys
        ]
        rows = self.table.together_with(with_batch_id(deltas, batch_id))
        totals = rows.groupBy(*self.keys).agg(*sums, F.max(BATCH_NO).alias(BATCH_NO))
        return overwrite_for_batch(self.table, totals, batch_id)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read().drop(BATCH_NO)
