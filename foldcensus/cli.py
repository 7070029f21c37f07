"""Load, annotate and validate datasets of predicted protein structures on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldcensus.conventions import BUCKET_SCHEME, OUTPUT_SUFFIXES
from foldcensus.filesystem import DATASET_PLACEHOLDER
from foldcensus.operators.inputs import get_configured_inputs, get_inputs_from_listing
from foldcensus.operators.inventory import (
    classify_bucket_objects,
    classify_folder_outputs,
)
from foldcensus.plans.annotate import annotate, resume
from foldcensus.plans.configured import (
    SETTINGS_SCHEMA,
    run_datasets,
    list_stored_inputs,
)
from foldcensus.plans.end_to_end import process_archives
from foldcensus.plans.folders import Folders
from foldcensus.plans.hit_tables import store_parsed_lines
from foldcensus.plans.load import load_archives
from foldcensus.plans.publish import summarize_reports
from foldcensus.plans.validate import has_failed, validate, validate_folders
from foldcensus.queries.catalog import all_queries
from foldcensus.runtime import checkpoint
from foldcensus.session import session
from foldcensus.sources.archives import list_archives
from foldcensus.sources.files import list_files, create_datasets_df, discover_datasets
from foldcensus.sources.tables import read_table
from foldcensus.sources.tsv import read_lines
from foldcensus.streaming.catalog import STREAM_JOBS
from foldcensus.tool.command import Tool

STUB_TOOL_NAME = "stand-in"
_MAX_DISPLAY_ROWS = 50

Arguments = argparse.Namespace


def _resolve_folders(arguments: Arguments) -> Folders:
    chosen = {field.name: getattr(arguments, field.name) for field in fields(Folders)}
    return Folders.under(arguments.root, **chosen)


def _build_tool(arguments: Arguments) -> Tool:
    if arguments.tool is None:
        raise SystemExit("this job needs --tool")
    names = ("library", "batch_size", "threads", "retries", "timeout_seconds")
    settings = {name: getattr(arguments, name) for name in names}
    if arguments.tool == STUB_TOOL_NAME:
        return Tool.stand_in(**settings)
    return Tool.from_command_line(arguments.tool, **settings)


def _load_table(spark: SparkSession, arguments: Arguments, name: str) -> DataFrame:
    rows = read_table(spark, arguments.data, name)
    return (
        rows.filter(col("organism").isin(arguments.datasets))
        if arguments.datasets
        else rows
    )


def _resolve_datasets(
    spark: SparkSession, arguments: Arguments, folder: str
) -> DataFrame:
    if arguments.datasets:
        return create_datasets_df(spark, arguments.datasets)
    return discover_datasets(spark, folder)


def _list_input_archives(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.data:
        return _load_table(spark, arguments, "source_archives")
    return list_archives(
        _resolve_datasets(spark, arguments, arguments.archives), arguments.archives
    )


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _load(spark: SparkSession, arguments: Arguments) -> bool:
    """Unpack tar archives into the datasets' input folders."""
    objects = load_archives(
        _list_input_archives(spark, arguments), _resolve_folders(arguments)
    )
    _show(objects.groupBy("organism").count())
    return True


def _annotate(spark: SparkSession, arguments: Arguments) -> bool:
    """Search the datasets' structure files and publish the results."""
    folders = _resolve_folders(arguments)
    tool = _build_tool(arguments)
    if arguments.data:
        configs = _load_table(spark, arguments, "dataset_configs")
        datasets = configs.select("organism")
        files = get_configured_inputs(
            _load_table(spark, arguments, "structure_files"), configs
        )
    else:
        datasets = _resolve_datasets(spark, arguments, folders.inputs)
        files = get_inputs_from_listing(list_files(datasets, folders.inputs))
    if files.isEmpty():
        # Most likely a mistyped name, and going on would blank the dataset's published totals.
        raise SystemExit("there are no structure files to annotate")
    if arguments.resume:
        outputs = classify_folder_outputs(list_files(datasets, folders.outputs))
        resumed = resume(
            files,
            outputs,
            folders,
            tool,
            arguments.partitions,
            objects_are_current=True,
        )
        _show(resumed.groupBy("organism", "status").count())
        _show(summarize_reports(datasets, folders, files))
        return True
    annotation = annotate(
        files, datasets, folders, tool, arguments.partitions, arguments.trial
    )
    _show(annotation.totals)
    print(
        f"Published to {annotation.folders.outputs} and {annotation.folders.summaries}"
    )
    return not (arguments.trial and annotation.empty_folders())


def _validate(spark: SparkSession, arguments: Arguments) -> bool:
    """Check that every input has its outputs; fail if segments are missing or outputs disagree."""
    folders = _resolve_folders(arguments)
    tool = _build_tool(arguments)
    if arguments.data:
        configs = _load_table(spark, arguments, "dataset_configs")
        objects = classify_bucket_objects(
            read_table(spark, arguments.data, "bucket_objects"), configs
        )
        files = get_configured_inputs(
            _load_table(spark, arguments, "structure_files"), configs
        )
        validation = validate(
            objects, files.filter("in_input_bucket"), configs, folders, tool
        )
    else:
        validation = validate_folders(
            _resolve_datasets(spark, arguments, folders.inputs), folders, tool
        )
    _show(validation.verdicts)
    _show(validation.rechecks)
    return not has_failed(validation.verdicts)


def _process(spark: SparkSession, arguments: Arguments) -> bool:
    """Load, annotate and validate in one run, continuing after the last finished stage."""
    archives = _list_input_archives(spark, arguments)
    folders = _resolve_folders(arguments)
    verdicts = process_archives(
        archives, folders, _build_tool(arguments), arguments.partitions
    )
    _show(verdicts)
    return not has_failed(verdicts)


def _run(spark: SparkSession, arguments: Arguments) -> bool:
    """Annotate datasets that each have their own buckets, file names and partitions."""
    settings = spark.read.json(
        arguments.settings, SETTINGS_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    files = list_stored_inputs(settings, arguments.store)
    if files.isEmpty():
        raise SystemExit("there are no structure files to annotate")
    outputs = run_datasets(
        files,
        settings,
        arguments.store,
        _resolve_folders(arguments),
        _build_tool(arguments),
    )
    _show(outputs.groupBy("organism", "kind").count())
    return True


def _parse(spark: SparkSession, arguments: Arguments) -> bool:
    """Read a folder of the tool's TSV files into the tables parsed_hits and parsed_segments."""
    for kind in ("search", "segment"):
        lines = checkpoint(read_lines(spark, arguments.files, OUTPUT_SUFFIXES[kind]))
        _show(store_parsed_lines(lines, kind, _resolve_folders(arguments)))
    return True


def _query(spark: SparkSession, arguments: Arguments) -> bool:
    """Run one of the ready-made queries over a folder of tables."""
    query = all_queries()[arguments.name]
    accepted = inspect.signature(query).parameters
    options = {"out": arguments.root} if "out" in accepted else {}
    if "tool" in accepted:
        options["tool"] = _build_tool(arguments)
    result = query(spark, arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        _show(result)
    return "verdict" not in result.columns or not has_failed(result)


def _follow(spark: SparkSession, arguments: Arguments) -> bool:
    """Run a streaming job on the files that keep arriving in its input table."""
    build = STREAM_JOBS[arguments.name]
    options = (
        {"tool": _build_tool(arguments)}
        if "tool" in inspect.signature(build).parameters
        else {}
    )
    build(spark, arguments.data, _resolve_folders(arguments), **options).follow(
        arguments.interval
    )
    return True


def _add_folder_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "folders", f"{DATASET_PLACEHOLDER} stands for the dataset"
    )
    group.add_argument(
        "--root", required=True, help="holds every folder that is not given below"
    )
    for field in fields(Folders):
        group.add_argument(f"--{field.name}", metavar="FOLDER")


def _add_tool_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    group = parser.add_argument_group("search tool")
    group.add_argument(
        "--tool", required=required, help=f"its command, or '{STUB_TOOL_NAME}'"
    )
    group.add_argument(
        "--library", default="", help="the path of its library on the workers"
    )
    group.add_argument(
        "--batch-size", type=int, default=Tool.batch_size, help="files per call"
    )
    group.add_argument(
        "--threads", type=int, default=Tool.threads, help="threads per call"
    )
    group.add_argument(
        "--retries", type=int, default=Tool.retries, help="tries of a file alone"
    )
    group.add_argument("--timeout-seconds", type=float, default=Tool.timeout_seconds)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldcensus", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[SparkSession, Arguments], bool],
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        text = action.__doc__
        subparser = commands.add_parser(name, help=text, description=text)
        subparser.set_defaults(action=action)
        return subparser

    load, run, check, process = map(command, (_load, _annotate, _validate, _process))
    for job in (load, run, check, process):
        job.add_argument(
            "datasets", nargs="*", help="the datasets to work on; all if omitted"
        )
        source = job.add_mutually_exclusive_group(required=job in (load, process))
        source.add_argument(
            "--data", help="read this folder of tables instead of listing files"
        )
        if job in (load, process):
            source.add_argument(
                "--archives", metavar="FOLDER", help="where the tar files are"
            )
        _add_folder_arguments(job)
        if job is not load:
            _add_tool_arguments(job, required=True)
        if job in (run, process):
            job.add_argument(
                "--partitions", type=int, help="per dataset; else one per 100 files"
            )
    mode = run.add_mutually_exclusive_group()
    mode.add_argument(
        "--trial", action="store_true", help="100 files, into fresh folders"
    )
    mode.add_argument("--resume", action="store_true", help="skip the finished inputs")

    configured = command(_run)
    configured.add_argument(
        "settings", help="a JSON file with a list of one object per dataset"
    )
    configured.add_argument(
        "--store", default=BUCKET_SCHEME, help="where the buckets are"
    )
    _add_folder_arguments(configured)
    _add_tool_arguments(configured, required=True)

    parse = command(_parse)
    parse.add_argument("files", help="the folder that holds them, at any depth")
    _add_folder_arguments(parse)

    query, follow = command(_query), command(_follow)
    for job, names in ((query, all_queries()), (follow, STREAM_JOBS)):
        job.add_argument("name", choices=names, metavar="NAME", help=", ".join(names))
        job.add_argument("--data", required=True, help="the folder of input tables")
        _add_tool_arguments(job, required=False)
    query.add_argument("--root", help="where the query publishes")
    query.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )
    _add_folder_arguments(follow)
    follow.add_argument(
        "--interval", default="15 seconds", help="the time between batches"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, and return 1 if the data failed its check."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if len(getattr(arguments, "datasets", [])) != 1:
        for name in ("archives", "inputs", "outputs"):
            if DATASET_PLACEHOLDER not in (
                getattr(arguments, name, None) or DATASET_PLACEHOLDER
            ):
                parser.error(
                    f"--{name} needs {DATASET_PLACEHOLDER} unless one dataset is named"
                )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return 0 if arguments.action(session(), arguments) else 1
