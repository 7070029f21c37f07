"""Configure an external search program and run it as a subprocess."""

import os
import select
import shlex
import signal
import subprocess
import tempfile
from collections.abc import Mapping, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass, field
from importlib import resources
from typing import NamedTuple

from foldcensus.conventions import INPUT_SUFFIX, OUTPUT_SUFFIXES

# Default arguments that make the search program segment structures and search its library.
SEARCH_ARGUMENTS = (
    "easy-search {files} {library} {prefix} tmp --iterate --output_headers -d cpu "
    "--threads {threads}"
)

# The n-th file of a call is staged as {STAGED_STEM}{n}.pdb, regardless of its original name. This
# avoids basename collisions and file names that the program might parse incorrectly.
STAGED_STEM = "input"

_LOG_TAIL_BYTES = 2000


class CallResult(NamedTuple):
    """A call's exit code, with any output file contents on success or the log tail on failure."""

    exit_code: int
    search_tsv: str | None = None
    segment_tsv: str | None = None
    log_tail: str | None = None


@dataclass(frozen=True)
class Tool:
    """Configuration for a command-line program that searches structure files.

    In ``command``, ``{files}`` expands to the paths of a batch, and ``{library}``, ``{prefix}``
    and ``{threads}`` to single values. The program exits with 0 on success and may write
    ``{prefix}_search.tsv`` and ``{prefix}_segment.tsv``. It is started without a shell.
    """

    command: Sequence[str]
    library: str = ""
    batch_size: int = 8
    threads: int = 2
    retries: int = 3
    timeout_seconds: float = 3600.0
    environment: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if "{files}" not in self.command:
            raise ValueError("the command needs a {files} argument")
        if min(self.batch_size, self.threads, self.retries) < 1:
            raise ValueError("batch_size, threads and retries must be at least 1")

    @classmethod
    def from_command_line(cls, command_line: str, **settings) -> "Tool":
        """Parse a shell-quoted command, appending ``SEARCH_ARGUMENTS`` if it has no ``{files}``."""
        template = (
            command_line
            if "{files}" in command_line
            else f"{command_line} {SEARCH_ARGUMENTS}"
        )
        return cls(shlex.split(template), **settings)

    @classmethod
    def stand_in(cls, **settings) -> "Tool":
        """Create an awk-based stub tool that needs no installation and has predictable output."""
        program = resources.files(__package__).joinpath("stand_in.awk").read_text()
        return cls(
            ["awk", program, "{prefix}", "{files}"],
            environment={"LC_ALL": "C"},
            **settings,
        )

    def arguments(self, files: Sequence[str], prefix: str) -> list[str]:
        """Build the argument list for one call by substituting the placeholders."""
        substitutions = {
            "{library}": self.library,
            "{prefix}": prefix,
            "{threads}": str(self.threads),
        }
        arguments = []
        for argument in self.command:
            for placeholder, value in substitutions.items():
                argument = argument.replace(placeholder, value)
            arguments += files if argument == "{files}" else [argument]
        return arguments

    def call(self, contents: Sequence[bytes]) -> CallResult:
        """Run the program once on the given file contents, in a temporary directory."""
        with closing(Workspace(self)) as workspace:
            return workspace.call(contents)


class Workspace:
    """A temporary directory in the executor's local scratch space, for sequential tool calls.

    The directory and environment are reused, since setting them up costs as much as a short call.
    """

    def __init__(self, tool: Tool) -> None:
        self.tool = tool
        self._environment = {
            **os.environ,
            "OMP_NUM_THREADS": str(tool.threads),
            **tool.environment,
        }
        self._make_folder()

    def close(self) -> None:
        """Remove the temporary directory."""
        self._temporary.cleanup()

    def call(self, contents: Sequence[bytes]) -> CallResult:
        """Run the program once on the given file contents, then clear the directory."""
        files = [
            f"{self._folder}/{STAGED_STEM}{n}{INPUT_SUFFIX}"
            for n in range(len(contents))
        ]
        prefix = f"{self._folder}/output"
        try:
            for file, content in zip(files, contents):
                with open(file, "wb") as staged_file:
                    staged_file.write(content)
            exit_code, log_tail = self._execute(self.tool.arguments(files, prefix))
            if exit_code != 0:
                return CallResult(exit_code, log_tail=log_tail)
            output_paths = (
                prefix + OUTPUT_SUFFIXES[kind] for kind in ("search", "segment")
            )
            return CallResult(0, *map(_read_text_if_exists, output_paths))
        finally:
            self._clear()

    def _make_folder(self) -> None:
        scratch_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        self._temporary = tempfile.TemporaryDirectory(
            prefix="tool-call-", dir=scratch_dir
        )
        self._folder = self._temporary.name

    def _clear(self) -> None:
        try:
            for name in os.listdir(self._folder):
                os.unlink(f"{self._folder}/{name}")
        except OSError:
            # The program left more than regular files (e.g. subdirectories), so recreate the directory.
            self.close()
            self._make_folder()

    def _execute(self, arguments: list[str]) -> tuple[int, str]:
        with open(f"{self._folder}/log", "w+b", buffering=0) as log:
            process = subprocess.Popen(
                arguments,
                cwd=self._folder,
                env=self._environment,
                stdin=subprocess.DEVNULL,
                stdout=log,
                stderr=log,
                start_new_session=True,
            )
            try:
                _wait_with_timeout(process, self.tool.timeout_seconds)
            finally:
                _kill_if_running(process)
                process.wait()
            log.seek(max(log.seek(0, os.SEEK_END) - _LOG_TAIL_BYTES, 0))
            return process.returncode, log.read().decode(errors="replace")


def _wait_with_timeout(process: subprocess.Popen, timeout_seconds: float) -> None:
    """Wait for exit or timeout, using a pidfd where available to avoid ``Popen.wait`` polling."""
    try:
        with open(os.pidfd_open(process.pid), "rb", buffering=0) as pidfd:
            select.select([pidfd], [], [], timeout_seconds)
    except (AttributeError, OSError, OverflowError, ValueError):
        with suppress(subprocess.TimeoutExpired):
            process.wait(timeout_seconds)


def _kill_if_running(process: subprocess.Popen) -> None:
    """If the process is still running, kill its process group, including child processes."""
    if process.poll() is None:
        with suppress(ProcessLookupError):
            os.killpg(process.pid, signal.SIGKILL)


def _read_text_if_exists(file: str) -> str | None:
    with suppress(FileNotFoundError), open(file, "rb", buffering=0) as output:
        return output.read().decode(errors="replace")
    return None


STUB_TOOL = Tool.stand_in()
