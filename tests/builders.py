"""Builders for small test inputs. All structures, archives and hits are synthetic."""

import gzip
import io
import tarfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldcensus.operators.inputs import get_bucket_inputs
from foldcensus.sources.tables import SCHEMAS
from foldcensus.tool.command import STUB_TOOL, Tool

START_TIME = datetime(2025, 3, 1, 22, 40, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_atom_line(
    number: int | str, plddt: float | str, residue: str = "ALA", name: str = " CA "
) -> str:
    score = plddt if isinstance(plddt, str) else f"{plddt:.2f}"
    return f"ATOM      1 {name} {residue} A{number:>4}{'':34}{score:>6}           C"


def make_structure(*hits: tuple[str, float], whole: bool = True) -> str:
    """Build PDB text for which the stub tool reports exactly the given (family, pLDDT) hits."""
    lines = [
        make_atom_line(1, plddt, family) for family, plddt in hits for _ in range(50)
    ]
    return "\n".join(["HEADER", *lines, "END\n" if whole else ""])


def gz(text: str | bytes) -> bytes:
    return gzip.compress(text.encode() if isinstance(text, str) else text)


def tar(members: Iterable[tuple[str, bytes | None]]) -> bytes:
    """Build a tar archive from (name, data) pairs. Members with ``None`` data become symlinks."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, data in members:
            header = tarfile.TarInfo(name)
            if data is None:
                header.type, header.linkname = tarfile.SYMTYPE, "elsewhere"
            header.size = len(data or b"")
            archive.addfile(header, io.BytesIO(data or b""))
    return buffer.getvalue()


def input_files(
    spark: SparkSession, contents: Mapping[str, str], organism: str = "a"
) -> DataFrame:
    rows = [
        (f"s3a://in/{name}.pdb", organism, START_TIME, text)
        for name, text in contents.items()
    ]
    return get_bucket_inputs(spark.createDataFrame(rows, SCHEMAS["structure_files"]))


def make_hit(hit_id: int, query: str, family: str = "X", **overrides) -> dict:
    required = {
        "hit_id": hit_id,
        "organism": "a",
        "query": query,
        "written_at": START_TIME,
    }
    return {**required, "metadata": f'{{"cath": "{family}"}}', **overrides}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write input tables as Parquet, filling missing columns with nulls."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_logging_tool(folder: Path) -> tuple[Tool, Callable[[], list[int]]]:
    """Return a wrapped stub tool and a function that lists the file count of each call so far."""
    log_path = folder / "calls.log"
    log_path.touch()
    n_fixed_args = len(STUB_TOOL.command) - 1
    wrapper = [
        "sh",
        "-c",
        f'echo $(($# - {n_fixed_args})) >> "$0"; exec "$@"',
        str(log_path),
    ]
    tool = replace(STUB_TOOL, command=[*wrapper, *STUB_TOOL.command])
    return tool, lambda: list(map(int, log_path.read_text().split()))


def write_tree(root: Path, files: Mapping[str, str]) -> None:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())


def read_tree(root: Path) -> dict[str, str]:
    files = (path for path in root.rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        small, large = sorted((components[a], components[b]), key=len)
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return {node: min(members) for node, members in components.items()}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
