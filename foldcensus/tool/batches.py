"""Executor-side logic: call the tool on a task's files in batches and log every call."""

import hashlib
import json
import re
import socket
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from itertools import batched, count, groupby
from operator import itemgetter

from pyspark import TaskContext

from foldcensus.conventions import INPUT_SUFFIX, NAME_COLUMNS, PROTEIN_KEY
from foldcensus.filesystem import RetryPolicy, read_bytes
from foldcensus.tool.command import STAGED_STEM, Tool, Workspace

FILE_KEY_COLUMNS = (*PROTEIN_KEY, "path")

# The tool_calls table columns, followed by those that map each output line to its input file.
CALL_SCHEMA = (
    "call_id bigint, batch_id bigint, organism string, attempt int, instance string, "
    "started_at timestamp, ended_at timestamp, input_files array<string>, exit_code int, "
    "search_tsv string, segment_tsv string, log_tail string, batch_key string, is_last boolean, "
    "inputs array<struct<organism: string, protein_id: string, path: string>>, "
    "search_owners array<int>, segment_owners array<int>"
)

# A call ID packs the run number, the task number and the call's sequence number within the task.
ID_BITS = 22
_STAGED_NAME_PATTERN = re.compile(
    rf"(?:.*/)?{STAGED_STEM}([0-9]+)(?:{re.escape(INPUT_SUFFIX)})?(.*)"
)


def get_first_call_id(run_no: int, task: int = 0) -> int:
    """Return the lowest call ID for a run and task. All IDs of later runs are higher."""
    return (run_no << ID_BITS | task) << ID_BITS


def _unquote_cell(cell: str) -> str:
    is_quoted = len(cell) > 1 and cell[0] == cell[-1] == '"'
    return cell[1:-1].replace('""', '"') if is_quoted else cell


def _quote_cell(text: str) -> str:
    text = text.replace("\t", " ").replace("\n", " ")
    return '"' + text.replace('"', '""') + '"' if '"' in text else text


def restore_protein_ids(
    tsv: str, column: str, protein_ids: list[str]
) -> tuple[str, list[int | None]]:
    """Replace staged file names or paths with protein IDs.

    Return the rewritten TSV and each row's input index, or ``None`` for an unmatched row.

    If there are well-formed rows but none refers to an input, the output format is unrecognised.
    This raises ``ValueError``, because the result would otherwise be published as "no hits".
    """
    header, *rows = [line.split("\t") for line in tsv.split("\n") if line] or [[]]
    column_names = list(map(_unquote_cell, header))
    column_index = column_names.index(column) if column in column_names else None
    input_indices = [None] * len(rows)
    valid_rows = [
        (row_index, cells)
        for row_index, cells in enumerate(rows)
        if len(cells) == len(header)
    ]
    for row_index, cells in valid_rows if column_index is not None else ():
        match = _STAGED_NAME_PATTERN.fullmatch(_unquote_cell(cells[column_index]))
        if match and int(match[1]) < len(protein_ids):
            input_indices[row_index] = int(match[1])
            cells[column_index] = _quote_cell(
                protein_ids[input_indices[row_index]] + match[2]
            )
    if valid_rows and all(index is None for index in input_indices):
        raise ValueError(
            f"the tool's output names none of its inputs under {column}: {rows[0]}"
        )
    return "".join("\t".join(cells) + "\n" for cells in (header, *rows)), input_indices


def _run_logged_call(
    workspace: Workspace, inputs: list[dict], contents: list[bytes], attempt: int
) -> dict:
    started_at = datetime.now(UTC)
    result = workspace.call(contents)
    protein_ids = [file["protein_id"] for file in inputs]
    call = {
        "organism": inputs[0]["organism"],
        "attempt": attempt,
        "is_last": result.exit_code == 0 or attempt == workspace.tool.retries,
        "instance": socket.gethostname(),
        "started_at": started_at,
        "ended_at": datetime.now(UTC),
        "input_files": [protein_id + INPUT_SUFFIX for protein_id in protein_ids],
        "inputs": inputs,
        **result._asdict(),
    }
    for kind, column in NAME_COLUMNS.items():
        if tsv := call[f"{kind}_tsv"]:
            call[f"{kind}_tsv"], call[f"{kind}_owners"] = restore_protein_ids(
                tsv, column, protein_ids
            )
    return call


def _run_batch_with_fallback(
    workspace: Workspace, inputs: list[dict], contents: list[bytes]
) -> Iterator[dict]:
    """Run the files as one batch. On failure, retry each file separately to isolate bad ones."""
    batch_call = _run_logged_call(workspace, inputs, contents, 0)
    yield batch_call
    if batch_call["is_last"]:
        return
    for file, content in zip(inputs, contents):
        for attempt in range(1, workspace.tool.retries + 1):
            retry_call = _run_logged_call(workspace, [file], [content], attempt)
            yield retry_call
            if retry_call["is_last"]:
                break


def _load_content(file: dict) -> bytes:
    return (
        file["content"]
        if "content" in file
        else RetryPolicy().call(read_bytes, file["path"])
    )


def calls_of_task(tool: Tool, run_no: int, files: Iterator[dict]) -> Iterator[dict]:
    """Run the tool on a partition's files and yield one log record per call.

    ``files`` must be sorted by dataset. A batch never spans datasets.
    """
    call_ids = count(get_first_call_id(run_no, TaskContext.get().partitionId()))
    datasets = groupby(files, itemgetter("organism"))
    batches = (
        batch for _, dataset in datasets for batch in batched(dataset, tool.batch_size)
    )
    with closing(Workspace(tool)) as workspace:
        for batch in batches:
            inputs = [{name: file[name] for name in FILE_KEY_COLUMNS} for file in batch]
            batch_metadata = {
                "batch_key": hashlib.md5(json.dumps(inputs).encode()).hexdigest()
            }
            calls = _run_batch_with_fallback(
                workspace, inputs, list(map(_load_content, batch))
            )
            for call, call_id in zip(calls, call_ids):
                batch_metadata.setdefault("batch_id", call_id)
                yield {"call_id": call_id, **batch_metadata, **call}
