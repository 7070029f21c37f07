"""Executor-side writers for files that need exact names."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldcensus.filesystem import (
    RetryPolicy,
    join_location,
    format_dataset_folder,
    qualify_uri,
    replacing,
    write_key,
)
from foldcensus.runtime import map_rows

UPLOAD_THREADS = 8
_LINES_PER_BLOCK = 10_000
_MAX_CHUNK_BYTES = 2 << 20


def _for_each_partition(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        return iter(())

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Yield rows as dicts in chunks of a few megabytes, or one row per thread if that is larger."""
    for batch in batches:
        chunk_size = max(
            _MAX_CHUNK_BYTES * batch.num_rows // (batch.nbytes + 1), UPLOAD_THREADS
        )
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size).to_pylist()


def write_objects(
    objects: DataFrame,
    folder: str,
    retry: RetryPolicy = RetryPolicy(),
    decode: Callable[[bytes], Iterable[bytes]] = lambda content: [content],
) -> None:
    """Write each ``organism, object_key, content`` row as a file, overwriting any existing one.

    ``{organism}`` in ``folder`` is a placeholder for the row's dataset. Writes are idempotent, so
    tasks can safely be retried after an executor loss.
    """
    folder_template = qualify_uri(folder)
    n_threads = 1 if folder_template.startswith("file:") else UPLOAD_THREADS

    def write_rows(rows: list[dict]) -> None:
        for row in rows:
            dataset_folder = format_dataset_folder(folder_template, row["organism"])
            retry.call(
                write_key,
                dataset_folder,
                row["object_key"],
                partial(decode, row["content"]),
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        with ThreadPoolExecutor(n_threads) as pool:
            for rows in _iter_row_chunks(batches):
                list(
                    pool.map(
                        write_rows,
                        (rows[start::n_threads] for start in range(n_threads)),
                    )
                )

    content = col("content").cast("binary")
    _for_each_partition(
        objects.select("organism", "object_key", content), write_partition
    )


def group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Globally sort ``object_key, position, line`` rows and concatenate adjacent lines into blocks.

    The single task that writes a very large file then only has to append prebuilt blocks.
    """

    def build_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        for _, file_rows in groupby(rows, itemgetter("object_key")):
            for block in batched(file_rows, _LINES_PER_BLOCK):
                yield {**block[0], "line": "\n".join(row["line"] for row in block)}

    sort_keys = ("object_key", "position")
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_rows(sorted_lines, build_blocks, lines.schema)


def write_line_files(
    lines: DataFrame,
    required_files: DataFrame,
    folder: str,
    header: str,
    final_newline: bool = True,
) -> None:
    """Write ``object_key, position, line`` rows to one file per key, in order, after a header.

    Every ``object_key`` in ``required_files`` gets a file even if it has no lines. Lines are
    streamed from Spark's sort to the file, so no file has to fit in memory.
    """
    folder = qualify_uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, file_rows in groupby(rows, itemgetter("object_key")):
            with replacing(join_location(folder, key)) as stream:
                stream.write(f"{header}\n".encode())
                separator = b""
                for row in file_rows:
                    if row["line"] is not None:
                        stream.write(separator + row["line"])
                        separator = b"\n"
                if final_newline:
                    stream.write(separator)

    sorted_lines = (
        lines.unionByName(required_files, allowMissingColumns=True)
        .repartition("object_key")
        .sortWithinPartitions("object_key", "position")
    )
    _for_each_partition(
        sorted_lines.select("object_key", col("line").cast("binary")), write_partition
    )
