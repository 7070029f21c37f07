"""End-to-end pipeline from downloaded archives to published reports and validation results."""

from pyspark.sql import DataFrame

from foldcensus.operators.inputs import get_inputs_from_listing
from foldcensus.plans.annotate import annotate
from foldcensus.plans.folders import Folders
from foldcensus.plans.load import LEDGER, load_archives
from foldcensus.plans.validate import validate_folders
from foldcensus.runtime import checkpoint
from foldcensus.sources.files import list_files
from foldcensus.tool.command import Tool


def process_archives(
    archives: DataFrame, folders: Folders, tool: Tool, partitions: int | None = None
) -> DataFrame:
    """Load, annotate and validate the archives, and return one row per dataset.

    The annotation and validation stages tag their results with the load version they processed. A
    restart therefore resumes after the last completed stage, while a new archive reruns both.
    """
    spark = archives.sparkSession
    load_archives(archives, folders)
    ledger = folders.table(spark, LEDGER)
    datasets = checkpoint(ledger.read().select("organism").distinct())
    load_version = ledger.version

    totals_table = folders.table(spark, "annotation_totals")
    if not totals_table.holds(load_version):
        files = get_inputs_from_listing(list_files(datasets, folders.inputs))
        totals_table.replace(
            annotate(files, datasets, folders, tool, partitions).totals, load_version
        )

    verdicts_table = folders.table(spark, "verdicts")
    if not verdicts_table.holds(load_version):
        verdicts_table.replace(
            validate_folders(datasets, folders, tool).verdicts, load_version
        )

    columns = (
        "n_inputs",
        "n_failed",
        "n_proteins",
        "mean_plddt",
        "plddt_std",
        "verdict",
    )
    return (
        totals_table.read()
        .join(verdicts_table.read(), "organism")
        .select("organism", *columns)
    )
