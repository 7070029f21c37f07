"""Queries that read and validate the raw structure files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, octet_length, replace, when

from foldcensus.conventions import BUCKET_SCHEME
from foldcensus.functions.names import is_hidden, strip_prefix
from foldcensus.operators import structures
from foldcensus.operators.inputs import filter_structure_files
from foldcensus.operators.segments import get_latest_segments
from foldcensus.plans.folders import Folders
from foldcensus.runtime import run_concurrently, materialize, repartition_if_needed
from foldcensus.sinks.objects import write_objects
from foldcensus.sources.files import list_files, create_datasets_df, with_content
from foldcensus.sources.tables import read_table

# Top-level directories of the mirror: one for paths with the bucket scheme, one for all others.
_BUCKETS, _OTHER = "buckets", "other"


def _read_structure_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "structure_files"))


def scan_structure_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the structures to a directory tree, then load the files back into a table.

    Returns each file's line count and checksum as read back, to verify that paths and contents
    survive the round trip. Paths with a hidden component are excluded.
    """
    folders = Folders.of_run(spark, out)
    path = col("path")
    scheme = lit(BUCKET_SCHEME)
    objects = _read_structure_files(spark, data_dir).select(
        when(path.startswith(scheme), _BUCKETS).otherwise(_OTHER).alias("organism"),
        strip_prefix(path, scheme).alias("object_key"),
        "content",
    )
    write_objects(objects.filter(~is_hidden(col("object_key"))), folders.inputs)

    listing = list_files(create_datasets_df(spark, [_BUCKETS, _OTHER]), folders.inputs)
    scanned_files = with_content(listing.filter(~is_hidden(col("key")))).select(
        concat(when(col("organism") == _BUCKETS, scheme).otherwise(""), "key").alias(
            "path"
        ),
        col("content").cast("string"),
    )
    n_newlines = octet_length("content") - octet_length(replace("content", lit("\n")))
    stored_files = folders.table(spark, "scanned_files").replace(scanned_files)
    return stored_files.select(
        "path",
        n_newlines.cast("long").alias("n_newlines"),
        md5("content").alias("content_md5"),
    )


def structure_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each structure from its file content, without running the tool.

    Returns the residue count, mean pLDDT, fraction of residues with pLDDT >= 70, and whether the
    file has its end record. This catches truncated or low-quality models before they use tool time.
    """
    return structures.confidence(
        filter_structure_files(_read_structure_files(spark, data_dir))
    )


def audit_domain_plddt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pLDDT reported by hits with the value computed from the current structure file.

    A domain is ``suspect`` if the two differ by more than 5, which suggests that the file was
    replaced after the search.
    """
    hits = read_table(spark, data_dir, "search_hits")
    return structures.audit_domain_confidence(
        hits, filter_structure_files(_read_structure_files(spark, data_dir))
    )


def extract_domain_structures(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each domain of a segmented structure to its own file, to view, align or catalogue.

    Returns each file's residue ranges, atom count and checksum. Domains that are malformed or
    contain no atoms are saved in ``rejected_pieces``.
    """
    folders = Folders.of_run(spark, out)
    files = filter_structure_files(_read_structure_files(spark, data_dir))
    choppings = get_latest_segments(
        read_table(spark, data_dir, "segment_rows"), ["chopping"]
    )
    domains = materialize(structures.split_into_domains(files, choppings))
    domain_cols = ("path", "domain_no", "organism", "chopping")
    is_valid = col("reject_reason").isNull()
    rejected_domains = domains.filter(~is_valid).select(*domain_cols, "reject_reason")
    run_concurrently(
        spark,
        lambda: write_objects(domains.filter(is_valid), folders.domains),
        lambda: folders.table(spark, "rejected_pieces").replace(rejected_domains),
    )
    return domains.filter(is_valid).select(
        *domain_cols, "n_atoms", md5("content").alias("content_md5")
    )
