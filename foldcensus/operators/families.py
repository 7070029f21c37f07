"""Domain family frequency statistics, per dataset and overall.

Hits are always aggregated before ranking, so window partitions contain a dataset's families,
which are bounded by the library's labels, rather than its individual hits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    split,
    when,
    width_bucket,
    xxhash64,
)

from foldcensus.conventions import PROTEIN_KEY
from foldcensus.functions.numbers import finite_or_null, to_utc_date
from foldcensus.operators.joins import skew_join
from foldcensus.operators.ranking import compute_exact_median
from foldcensus.runtime import checkpoint

N_CATH_LEVELS = 4


def summarize_hits(hits: DataFrame) -> DataFrame:
    """``organism, cath_code, count``: the number of hits per dataset and family."""
    return hits.groupBy("organism", col("cath_id").alias("cath_code")).count()


def summarize_results(results: DataFrame) -> DataFrame:
    """Like :func:`summarize_hits`, but sum the ``families`` counts of protein results."""
    return (
        results.select("organism", inline("families"))
        .groupBy("organism", col("cath_id").alias("cath_code"))
        .agg(F.sum("count").alias("count"))
    )


def get_top_families(summary: DataFrame, n: int = 10) -> DataFrame:
    """Return each dataset's ``n`` most frequent families with their share and cumulative share."""
    dataset_window = Window.partitionBy("organism")
    rank_window = dataset_window.orderBy(desc("count"), "cath_code")
    total = F.sum("count").over(dataset_window)
    return summary.select(
        "organism",
        row_number().over(rank_window).alias("rank"),
        "cath_code",
        "count",
        (col("count") / total).alias("share"),
        (F.sum("count").over(rank_window) / total).alias("cumulative_share"),
    ).filter(col("rank") <= n)


def rollup_by_hierarchy(hits: DataFrame) -> DataFrame:
    """Count hits and distinct proteins per dataset at each level of the CATH hierarchy."""
    depth = least(size(split("cath_id", r"\.")), lit(N_CATH_LEVELS))
    prefix = expr("substring_index(cath_id, '.', level)")
    total_hits = F.sum(when(col("level") == 1, col("n_hits")))
    return (
        hits.withColumn("level", explode(sequence(lit(1), depth)))
        .groupBy("organism", "level", prefix.alias("prefix"))
        .agg(
            count("*").alias("n_hits"), count_distinct("protein_id").alias("n_proteins")
        )
        .withColumn(
            "share", col("n_hits") / total_hits.over(Window.partitionBy("organism"))
        )
    )


def compute_family_profiles(hits: DataFrame) -> DataFrame:
    """Compute each family's prevalence and the mean and exact median pLDDT of its hits."""
    # Use grouping sets to count hits by dataset and by pLDDT value in a single pass.
    protein_cols = ["cath_code", *PROTEIN_KEY]
    score_cols = ["cath_code", "plddt"]
    counts = checkpoint(
        hits.withColumns(
            {"cath_code": col("cath_id"), "plddt": finite_or_null("dom_plddt")}
        )
        .groupingSets([protein_cols, score_cols], *protein_cols, "plddt")
        .count()
        .groupBy("cath_code", "organism", "plddt")
        .agg(F.sum("count").alias("count"), count("*").alias("n_proteins"))
    )
    dataset_counts = counts.filter(col("organism").isNotNull())
    score_counts = counts.filter(col("plddt").isNotNull())
    n_datasets = dataset_counts.select("organism").distinct().count()

    is_dataset_row = col("organism").isNotNull()
    is_score_row = col("plddt").isNotNull()
    n_scored = F.sum(when(is_score_row, col("count")))
    profiles = counts.groupBy("cath_code").agg(
        F.sum(when(is_dataset_row, col("count"))).alias("n_hits"),
        F.sum(when(is_dataset_row, col("n_proteins"))).alias("n_proteins"),
        count("organism").alias("n_organisms"),
        (count("organism") == n_datasets).alias("is_core"),
        (F.sum(col("plddt") * col("count")) / n_scored).alias("mean_plddt"),
    )
    bucket = width_bucket("plddt", lit(0.0), lit(100.0), 100)
    medians = compute_exact_median(score_counts, ["cath_code"], "plddt", bucket)
    return profiles.join(
        medians.withColumnRenamed("median", "median_plddt"), "cath_code", "left"
    )


def detect_label_drift(hits: DataFrame, library: DataFrame) -> DataFrame:
    """Count stored hits whose library entry has since been dropped, unlabelled or relabelled."""
    recorded_labels = hits.filter(col("target_id").isNotNull()).select(
        *PROTEIN_KEY, "target_id", col("cath_id").alias("recorded_cath")
    )
    current_labels = library.select(
        "target_id",
        col("cath").alias("current_cath"),
        when(col("cath").isNull(), "unlabelled")
        .otherwise("relabelled")
        .alias("change"),
    )
    return (
        skew_join(recorded_labels, current_labels, ["target_id"], "left")
        .filter(~col("recorded_cath").eqNullSafe(col("current_cath")))
        .fillna({"change": "dropped"})
        .groupBy("target_id", "recorded_cath", "current_cath", "change")
        .agg(
            count("*").alias("n_hits"), count_distinct(*PROTEIN_KEY).alias("n_proteins")
        )
    )


def build_daily_reach_sketches(hits: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Compute ``n_hits`` and a HyperLogLog sketch of ``proteins`` per family and UTC day.

    A sketch has at most ``2 ** lg_config_k`` one-byte registers and a 40-byte header. The standard
    error is below 1% at the default precision.
    """
    day = to_utc_date(col("written_at"))
    return hits.groupBy(col("cath_id").alias("cath_code"), day.alias("day")).agg(
        count("*").alias("n_hits"),
        hll_sketch_agg(xxhash64(*PROTEIN_KEY), lg_config_k).alias("proteins"),
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches across days and loads to estimate each family's distinct protein count."""
    return sketches.groupBy("cath_code").agg(
        F.sum("n_hits").alias("n_hits"),
        hll_sketch_estimate(hll_union_agg("proteins")).alias("approx_proteins"),
    )
