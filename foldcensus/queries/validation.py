"""Queries that validate a run's outputs against its inputs using the bucket listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldcensus.conventions import DEFAULT_PARTITIONS
from foldcensus.operators import inventory
from foldcensus.operators.inputs import get_configured_inputs
from foldcensus.operators.sampling import spot_sample
from foldcensus.plans.folders import Folders
from foldcensus.plans.repair import repair_outputs
from foldcensus.plans.validate import recheck_sample, validate
from foldcensus.runtime import checkpoint
from foldcensus.sinks.reports import write_missing_reports
from foldcensus.sources.tables import read_table
from foldcensus.tool.command import STUB_TOOL, Tool
from foldcensus.tool.runner import FILES_PER_TASK


def _read_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_configs")


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = read_table(spark, data_dir, "bucket_objects")
    return inventory.classify_bucket_objects(listing, _read_configs(spark, data_dir))


def _read_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "structure_files")
    return get_configured_inputs(files, _read_configs(spark, data_dir)).filter(
        "in_input_bucket"
    )


def validate_dataset(
    spark: SparkSession, data_dir: str, out: str | None = None, tool: Tool = STUB_TOOL
) -> DataFrame:
    """Check whether each dataset's run is complete.

    Returns counts of inputs, outputs and missing outputs, and a verdict: ``complete``,
    ``needs_recheck``, ``inconsistent`` or ``missing_segments``. The missing-ID reports are always
    written.
    """
    objects = _read_objects(spark, data_dir)
    files = _read_input_files(spark, data_dir)
    folders = Folders.of_run(spark, out)
    return validate(
        objects, files, _read_configs(spark, data_dir), folders, tool
    ).verdicts


def recheck_missing_hits(
    spark: SparkSession, data_dir: str, out: str | None = None, tool: Tool = STUB_TOOL
) -> DataFrame:
    """Check whether missing search files indicate "no hits" or lost results.

    Reruns the tool on up to eight affected inputs per dataset. A row is ``ok`` only if the tool
    succeeds and again finds no hits.
    """
    presence = inventory.aggregate_presence(
        _read_objects(spark, data_dir).filter(col("kind") == "search")
    )
    return recheck_sample(
        _read_input_files(spark, data_dir), presence, Folders.of_run(spark, out), tool
    )


def spot_sample_inputs(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 10% of each dataset's inputs, up to eight, for manual review.

    Sampling is uniform and deterministic for a given ``seed``.
    """
    inputs = _read_objects(spark, data_dir).filter(col("kind") == inventory.INPUT_KIND)
    sample = spot_sample(inputs.select("organism", "id").distinct(), "id", seed)
    return sample.select(
        "organism", "draw_no", "id", col("n_candidates").alias("n_inputs")
    )


def output_manifest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a manifest table of the existing output files, keyed by dataset, protein and kind.

    This lets other tools look up a file's size and modification time without parsing paths.
    """
    table = Folders.of_run(spark, out).table(spark, "manifest")
    return table.replace(inventory.manifest(_read_objects(spark, data_dir)))


def artifact_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file count, empty file count and total bytes per dataset and output kind.

    Every dataset has a row for all three kinds, so a kind with no files is easy to spot.
    """
    outputs = inventory.manifest(_read_objects(spark, data_dir))
    return inventory.summarize_outputs(outputs, _read_configs(spark, data_dir))


def missing_outputs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """List the missing outputs by protein and kind.

    Also writes the IDs to one CSV per dataset and kind for resubmission.
    """
    missing = checkpoint(
        inventory.find_missing_outputs(
            inventory.aggregate_presence(_read_objects(spark, data_dir))
        )
    )
    write_missing_reports(
        missing, _read_configs(spark, data_dir), Folders.of_run(spark, out).reports
    )
    return missing


def orphan_and_stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid outputs as ``orphan``, ``stale`` or ``empty``.

    The files are only reported; deleting or regenerating them is left to the owner.
    """
    return inventory.find_invalid_outputs(_read_objects(spark, data_dir))


def partition_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dataset's configured partition count against its input count.

    With more than 100 files per task, rerunning the tool after an executor loss is expensive.
    """
    objects = _read_objects(spark, data_dir)
    configs = _read_configs(spark, data_dir)
    return inventory.recommend_partitions(
        objects, configs, DEFAULT_PARTITIONS, FILES_PER_TASK
    )


def repair_published_outputs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild missing or empty per-protein files from the stored hits and segments.

    Returns one row per affected file, marked ``rebuilt``, or ``rerun`` if the tool must run again.
    """
    source_tables = (
        read_table(spark, data_dir, name) for name in ("search_hits", "segment_rows")
    )
    return repair_outputs(
        _read_objects(spark, data_dir), *source_tables, Folders.of_run(spark, out)
    )
