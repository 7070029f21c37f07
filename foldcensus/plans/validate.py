"""Validate that every input has its expected outputs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from foldcensus.conventions import PROTEIN_KEY
from foldcensus.operators import inventory
from foldcensus.operators.inputs import get_inputs_from_listing
from foldcensus.operators.joins import semi_join_with_pushdown
from foldcensus.operators.sampling import spot_sample
from foldcensus.plans.folders import Folders
from foldcensus.runtime import checkpoint, run_concurrently
from foldcensus.sinks.reports import write_missing_reports
from foldcensus.sources.files import list_files
from foldcensus.tool.command import Tool
from foldcensus.tool.runner import FILE_KEY_COLUMNS, run_tool

_RECHECK_SCHEMA = "organism string, draw_no int, n_candidates bigint, path string, n_hits bigint, ok boolean"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Validation output: one ``verdicts`` row per dataset and one ``rechecks`` row per rerun file."""

    verdicts: DataFrame
    rechecks: DataFrame


def has_failed(verdicts: DataFrame) -> bool:
    """Return whether any dataset has missing segment files or inconsistent outputs."""
    return not verdicts.filter(
        col("verdict").isin(*inventory.FAILING_VERDICTS)
    ).isEmpty()


def recheck_sample(
    files: DataFrame, presence: DataFrame, folders: Folders, tool: Tool, seed: int = 0
) -> DataFrame:
    """Rerun the tool on a sample of the files that have no search output, without publishing.

    A sampled file is ``ok`` if the tool again finds no hits. ``n_hits`` is null if the tool fails.
    """
    with_output = presence.filter(inventory.has_kind("search")).withColumnRenamed(
        "id", "protein_id"
    )
    candidates = files.select(*FILE_KEY_COLUMNS).join(
        with_output, list(PROTEIN_KEY), "left_anti"
    )
    sample = checkpoint(spot_sample(candidates, "path", seed))
    sampled_files = semi_join_with_pushdown(
        files, sample.select(*FILE_KEY_COLUMNS), "path"
    )
    run = run_tool(
        sampled_files, tool, folders.table(files.sparkSession, "recheck_calls")
    )
    n_hits = when(col("status") == "ok", coalesce("count", lit(0)))
    return (
        sample.join(run.outcomes(), list(FILE_KEY_COLUMNS))
        .join(
            run.hits().groupBy(*FILE_KEY_COLUMNS).count(),
            list(FILE_KEY_COLUMNS),
            "left",
        )
        .select(
            "organism",
            "draw_no",
            "n_candidates",
            "path",
            n_hits.alias("n_hits"),
            n_hits.eqNullSafe(0).alias("ok"),
        )
    )


def validate(
    objects: DataFrame,
    files: DataFrame,
    datasets: DataFrame,
    folders: Folders,
    tool: Tool,
) -> ValidationResult:
    """Compute each dataset's verdict from ``objects``, and always write its missing-id reports.

    For datasets missing only the outputs of proteins without hits, :func:`recheck_sample` runs on
    their ``files``. The result is saved in the ``rechecks`` table and does not affect the verdict.
    """
    spark = objects.sparkSession
    presence = checkpoint(inventory.aggregate_presence(objects))

    def run_checks() -> ValidationResult:
        verdicts = checkpoint(inventory.verdicts(presence, datasets))
        datasets_to_recheck = verdicts.filter(col("verdict") == "needs_recheck").select(
            "organism"
        )
        if datasets_to_recheck.isEmpty():
            sample_results = spark.createDataFrame([], _RECHECK_SCHEMA)
        else:
            filtered_dfs = (
                semi_join_with_pushdown(df, datasets_to_recheck, "organism")
                for df in (files, presence)
            )
            sample_results = recheck_sample(*filtered_dfs, folders, tool)
        rechecks = folders.table(spark, "rechecks").replace(sample_results)
        if n_unconfirmed := rechecks.filter(~col("ok")).count():
            _log.warning(
                "%d rechecked files fail, or have hits but no search file",
                n_unconfirmed,
            )
        return ValidationResult(verdicts, rechecks)

    validation, _ = run_concurrently(
        spark,
        run_checks,
        lambda: write_missing_reports(
            inventory.find_missing_outputs(presence), datasets, folders.reports
        ),
    )
    return validation


def validate_folders(
    datasets: DataFrame, folders: Folders, tool: Tool
) -> ValidationResult:
    """Run :func:`validate` on the current contents of the input and output folders."""
    inputs, outputs = run_concurrently(
        datasets.sparkSession,
        lambda: list_files(datasets, folders.inputs),
        lambda: list_files(datasets, folders.outputs),
    )
    objects = inventory.classify_folder_objects(inputs, outputs)
    return validate(objects, get_inputs_from_listing(inputs), datasets, folders, tool)
