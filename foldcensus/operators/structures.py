"""Parse structure files to compute pLDDT confidence and extract each domain's atoms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    left,
    lit,
    md5,
    posexplode,
    size,
    split,
    substring_index,
    transform,
    try_divide,
    when,
)

from foldcensus.conventions import DOMAIN_KEY, INPUT_SUFFIX, PROTEIN_KEY
from foldcensus.functions.evaluation import evaluate_once
from foldcensus.functions.names import extract_protein_id, strip_suffix
from foldcensus.functions.numbers import decimal_number, finite_or_null
from foldcensus.functions.structures import (
    is_atom,
    is_range_list,
    is_residue,
    plddt_text,
    parse_range_list,
    residue_number,
)
from foldcensus.operators.hits import parse_chopping_ranges
from foldcensus.operators.joins import broadcast_if_small, skew_join
from foldcensus.runtime import checkpoint

CONFIDENT_PLDDT_THRESHOLD = 70.0
SUSPECT_PLDDT_DIFFERENCE = 5.0


def confidence(files: DataFrame) -> DataFrame:
    """Return each file's residue counts, mean pLDDT, confident fraction and completeness flag.

    Lines are partially aggregated in the task that read the file, so one row per file is shuffled.
    """
    line, score = col("line"), col("score")
    return (
        files.select("path", "organism", explode(split("content", "\n")).alias("line"))
        .withColumn("field", when(is_residue(line), plddt_text(line)))
        .withColumn("score", decimal_number(col("field")))
        .groupBy("path", "organism")
        .agg(
            count("field").alias("n_residues"),
            count(score).alias("n_scored"),
            avg(score).alias("mean_plddt"),
            avg((score >= CONFIDENT_PLDDT_THRESHOLD).cast("int")).alias(
                "confident_share"
            ),
            bool_or(line.startswith("END")).alias("is_whole"),
        )
    )


def _base_name() -> Column:
    return strip_suffix(substring_index("path", "/", -1), INPUT_SUFFIX)


def _in_ranges(number: Column) -> Column:
    return exists("ranges", lambda span: number.between(span["first"], span["last"]))


def _parse_residues(files: DataFrame) -> DataFrame:
    """Parse each file into an array of ``(number, plddt)`` to avoid shuffling the raw text."""
    numbers = transform("lines", residue_number).alias("number")
    scores = transform(transform("lines", plddt_text), decimal_number).alias("plddt")
    return files.withColumn(
        "lines", F.filter(split("content", "\n"), is_residue)
    ).select(
        "path",
        "organism",
        _base_name().alias("protein_id"),
        arrays_zip(numbers, scores).alias("residues"),
    )


def audit_domain_confidence(hits: DataFrame, files: DataFrame) -> DataFrame:
    """Recompute each matched domain's pLDDT from its file and flag mismatches with the hits."""
    reported = (
        hits.groupBy(*DOMAIN_KEY, "chopping")
        .agg(avg(finite_or_null("dom_plddt")).alias("reported_plddt"))
        .withColumn("protein_id", extract_protein_id("query"))
    )

    def is_scored_in_domain(residue: Column) -> Column:
        return _in_ranges(residue["number"]) & residue["plddt"].isNotNull()

    score_sum = aggregate("scores", lit(0.0), lambda acc, score: acc + score)
    difference = F.round(F.abs(col("measured_plddt") - col("reported_plddt")), 6)
    return (
        parse_chopping_ranges(skew_join(reported, _parse_residues(files), PROTEIN_KEY))
        .withColumn("scores", F.filter("residues", is_scored_in_domain)["plddt"])
        .select(
            "path",
            "query",
            "chopping",
            "organism",
            size("scores").cast("long").alias("n_residues"),
            try_divide(score_sum, size("scores")).alias("measured_plddt"),
            "reported_plddt",
        )
        .withColumn(
            "suspect", coalesce(difference > SUSPECT_PLDDT_DIFFERENCE, lit(False))
        )
    )


def split_into_domains(files: DataFrame, choppings: DataFrame) -> DataFrame:
    """Split each file into one row per domain in its protein's comma-separated ``chopping``.

    Each row has the ``object_key`` and ``content`` of the domain file, and a ``reject_reason`` if
    it is invalid. The key includes a hash of the path because base names are not unique.
    """
    protein_files = files.select(
        "path", "organism", _base_name().alias("protein_id"), "content"
    )
    matched_choppings = broadcast_if_small(
        checkpoint(choppings.join(protein_files, list(PROTEIN_KEY), "left_semi"))
    )
    range_text = col("piece")
    domain_no = col("index") + 1
    n_atoms = size("atoms").cast("long")
    has_valid_ranges = forall(
        "ranges", lambda span: span["first"] <= span["last"]
    ).eqNullSafe(True)
    reject_reason = when(~has_valid_ranges, "bad_ranges").when(n_atoms == 0, "no_atoms")
    file_stem = concat_ws("_", _base_name(), left(md5("path"), lit(16)), domain_no)
    return (
        protein_files.join(matched_choppings, list(PROTEIN_KEY))
        .withColumn("atoms", evaluate_once(F.filter(split("content", "\n"), is_atom)))
        .select("*", posexplode(split("chopping", ",")).alias("index", "piece"))
        .withColumn(
            "ranges",
            evaluate_once(
                when(is_range_list(range_text), parse_range_list(range_text))
            ),
        )
        .withColumn(
            "atoms",
            evaluate_once(
                F.filter("atoms", lambda line: _in_ranges(residue_number(line)))
            ),
        )
        .select(
            "path",
            domain_no.alias("domain_no"),
            "organism",
            range_text.alias("chopping"),
            n_atoms.alias("n_atoms"),
            concat(file_stem, lit(INPUT_SUFFIX)).alias("object_key"),
            concat_ws("\n", "atoms", lit("END\n")).alias("content"),
            reject_reason.alias("reject_reason"),
        )
    )
