"""Annotate datasets with per-dataset buckets, file names and partition counts.

``settings`` has the columns ``organism, input_bucket, output_bucket``, and optionally
``n_partitions``, ``summary_bucket``, ``summary_key`` and ``statistics_key``. All buckets share one
``store_uri``: ``s3a://`` for the session's configured object store, or a folder that emulates it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    instr,
    lit,
    size,
    split,
    struct,
    substr,
    when,
)

from foldcensus.conventions import (
    DEFAULT_PARTITIONS,
    OUTPUT_SUFFIXES,
    REPORT_HEADER,
    STATISTICS_FILE,
    SUMMARY_BUCKET,
    SUMMARY_SUFFIX,
)
from foldcensus.filesystem import (
    DATASET_PLACEHOLDER,
    format_dataset_folder,
    qualify_uri,
)
from foldcensus.functions.names import bucket_root
from foldcensus.operators.families import summarize_results
from foldcensus.operators.inputs import get_inputs_from_listing
from foldcensus.operators.joins import broadcast_if_small
from foldcensus.operators.proteins import dataset_stats
from foldcensus.plans.annotate import record_failures, search_and_publish
from foldcensus.plans.folders import Folders
from foldcensus.plans.publish import build_protein_files
from foldcensus.runtime import checkpoint, run_concurrently
from foldcensus.sinks.objects import write_objects
from foldcensus.sinks.reports import write_family_summaries
from foldcensus.sinks.statistics import upsert_statistics
from foldcensus.sources.files import list_files, with_content
from foldcensus.tool.command import Tool
from foldcensus.tool.runner import FILE_KEY_COLUMNS, ToolRun

SETTINGS_SCHEMA = (
    "organism string, input_bucket string, output_bucket string, n_partitions int, "
    "summary_bucket string, summary_key string, statistics_key string"
)


def _bucket_folder_template(store_uri: str) -> str:
    """Return a folder template whose dataset placeholder is filled with a bucket name."""
    return qualify_uri(f"{store_uri.removesuffix('/')}/{DATASET_PLACEHOLDER}")


def _list_buckets(settings: DataFrame, bucket_col: Column, store_uri: str) -> DataFrame:
    bucket_names = settings.select(bucket_col.alias("organism")).distinct()
    return list_files(
        bucket_names, _bucket_folder_template(store_uri)
    ).withColumnRenamed("organism", "bucket")


def with_defaults(settings: DataFrame) -> DataFrame:
    """Apply defaults to optional settings that are missing or null."""
    defaults = {
        "n_partitions": lit(DEFAULT_PARTITIONS),
        "summary_bucket": lit(SUMMARY_BUCKET),
        "summary_key": concat("organism", lit(SUMMARY_SUFFIX)),
        "statistics_key": lit(STATISTICS_FILE),
    }
    overrides = {
        name: coalesce(name, defaults[name])
        for name in defaults.keys() & settings.columns
    }
    return checkpoint(settings.withColumns(defaults | overrides))


def list_stored_inputs(settings: DataFrame, store_uri: str) -> DataFrame:
    """List the structure files in each dataset's input bucket. A shared bucket is listed once."""
    inputs = get_inputs_from_listing(
        _list_buckets(settings, col("input_bucket"), store_uri)
    )
    return inputs.join(
        settings.select("organism", col("input_bucket").alias("bucket")), "bucket"
    )


def _publish_summaries(results: DataFrame, settings: DataFrame, store_uri: str) -> None:
    summary = checkpoint(summarize_results(results).join(settings, "organism"))
    statistics = checkpoint(settings.join(dataset_stats(results), "organism", "left"))
    keys_by_bucket = settings.groupBy("summary_bucket").agg(
        collect_set("statistics_key")
    )
    for bucket, statistics_keys in keys_by_bucket.collect():
        folder = format_dataset_folder(_bucket_folder_template(store_uri), bucket)
        in_bucket = col("summary_bucket") == bucket
        write_family_summaries(
            summary.filter(in_bucket),
            settings.filter(in_bucket),
            folder,
            col("summary_key"),
        )
        for key in statistics_keys:
            updates = statistics.filter(in_bucket & (col("statistics_key") == key))
            upsert_statistics(updates, folder, file_name=key)


def run_datasets(
    files: DataFrame, settings: DataFrame, store_uri: str, folders: Folders, tool: Tool
) -> DataFrame:
    """Search ``files`` and publish each dataset's results to its configured buckets.

    Only logs and metrics are written to ``folders``. Reads the buckets back and returns the
    ``path``, ``kind`` and ``n_records`` of each stored output for these files and datasets.
    """
    settings = broadcast_if_small(with_defaults(settings))

    def publish(run: ToolRun, results: DataFrame) -> None:
        for objects in build_protein_files(
            run.search_lines, run.segment_lines, results, FILE_KEY_COLUMNS
        ):
            objects_with_settings = objects.join(settings, "organism")
            objects_by_bucket = objects_with_settings.withColumn(
                "organism", col("output_bucket")
            )
            write_objects(objects_by_bucket, _bucket_folder_template(store_uri))

    files_with_settings = files.join(
        settings.select("organism", "n_partitions"), "organism"
    )
    run, results, publish_last_chunk = search_and_publish(
        files_with_settings, folders, tool, None, publish
    )
    run_concurrently(
        files.sparkSession,
        publish_last_chunk,
        lambda: _publish_summaries(results, settings, store_uri),
        lambda: record_failures(run, folders),
    )
    return _read_stored_outputs(run.outcomes(), settings, store_uri)


def _read_stored_outputs(
    files: DataFrame, settings: DataFrame, store_uri: str
) -> DataFrame:
    output_keys = (
        struct(concat("protein_id", lit(suffix)).alias("key"), lit(kind).alias("kind"))
        for kind, suffix in OUTPUT_SUFFIXES.items()
    )
    files_with_settings = files.join(settings, "organism")
    outputs = files_with_settings.select(
        "organism", "output_bucket", inline(array(*output_keys))
    )
    summaries = settings.select(
        "organism", "summary_bucket", "summary_key", lit("summary")
    )
    candidates = outputs.union(summaries).toDF("organism", "bucket", "key", "kind")
    listing = _list_buckets(
        settings, explode(array("output_bucket", "summary_bucket")), store_uri
    )
    text = col("content").cast("string")
    # Skip the comment line that precedes a report's header.
    header_pos = when(
        col("kind") == "parsed", instr(text, f"\n{REPORT_HEADER}")
    ).otherwise(1)
    n_lines = size(array_remove(split(substr(text, header_pos), "\n"), ""))
    return with_content(checkpoint(listing.join(candidates, ["bucket", "key"]))).select(
        "organism",
        concat(bucket_root("bucket"), "key").alias("path"),
        "kind",
        (n_lines - 1).cast("long").alias("n_records"),
    )
