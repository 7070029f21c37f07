"""Compare datasets by their domain families.

Both reports are dense matrices by definition, with a row even where there is no overlap. Hits are
first aggregated to one count per dataset and family. The matrix is then computed in tiles, so each
output row is produced once and the work per task stays bounded as the data grows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, try_divide

from foldcensus.conventions import PROTEIN_KEY
from foldcensus.operators.joins import (
    TILE_KEY,
    compare_tiles,
    compute_split_count,
    assign_tiles,
)
from foldcensus.runtime import checkpoint

_SIMILARITY_SCHEMA = "organism_a string, organism_b string, n_shared bigint, jaccard double, cosine double"


def compute_enrichment(hits: DataFrame, tile_side: int = 512) -> DataFrame:
    """Compare the fraction of proteins with each family in each dataset against all the others."""
    # Rows with a null cath_code hold each dataset's total protein count.
    counts = checkpoint(
        hits.withColumnRenamed("cath_id", "cath_code")
        .groupingSets(
            [[*PROTEIN_KEY, "cath_code"], list(PROTEIN_KEY)], *PROTEIN_KEY, "cath_code"
        )
        .count()
        .groupBy("organism", "cath_code")
        .agg(count("*").alias("n_proteins"))
    )
    family_counts = counts.filter(col("cath_code").isNotNull())
    dataset_totals = counts.filter(col("cath_code").isNull()).select(
        "organism", col("n_proteins").alias("in_dataset")
    )
    family_totals = family_counts.groupBy("cath_code").agg(
        F.sum("n_proteins").alias("with_family")
    )
    n_datasets, total_proteins = dataset_totals.agg(
        count("*"), F.sum("in_dataset")
    ).first()

    n_splits = compute_split_count(n_datasets, tile_side), compute_split_count(
        family_totals.count(), tile_side
    )
    dataset_tiles, family_tiles = assign_tiles(
        dataset_totals, family_totals, ("organism", "cath_code"), n_splits
    )
    share = col("n_proteins") / col("in_dataset")
    rest_share = try_divide(
        col("with_family") - col("n_proteins"), lit(total_proteins) - col("in_dataset")
    )
    return (
        dataset_tiles.join(family_tiles, list(TILE_KEY))
        .join(family_counts, ["organism", "cath_code"], "left")
        .fillna({"n_proteins": 0})
        .select(
            "organism",
            "cath_code",
            "n_proteins",
            share.alias("share"),
            rest_share.alias("rest_share"),
            try_divide(share, rest_share).alias("fold"),
        )
    )


def _build_profile_matrix(
    summary: pa.Table, families: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    organisms = pc.unique(summary["organism"]).sort()
    matrix = np.zeros((len(organisms), len(families)))
    row_indices = pc.index_in(summary["organism"], organisms).to_numpy()
    matrix[row_indices, pc.index_in(summary["cath_code"], families).to_numpy()] = (
        summary["count"]
    )
    return organisms, matrix


def _compare_profiles(left: pa.Table, right: pa.Table) -> pa.Table:
    families = pc.unique(
        pa.chunked_array(left["cath_code"].chunks + right["cath_code"].chunks)
    )
    organisms_a, counts_a = _build_profile_matrix(left, families)
    organisms_b, counts_b = _build_profile_matrix(right, families)
    presence_a = np.sign(counts_a)
    presence_b = np.sign(counts_b)
    intersection = presence_a @ presence_b.T
    union = np.add.outer(presence_a.sum(axis=1), presence_b.sum(axis=1)) - intersection
    norm_products = np.outer(
        np.linalg.norm(counts_a, axis=1), np.linalg.norm(counts_b, axis=1)
    )
    pair_mask = np.ones(intersection.shape, bool)
    a, b = np.nonzero(
        np.triu(pair_mask, 1) if organisms_a.equals(organisms_b) else pair_mask
    )
    return pa.table(
        {
            "organism_a": organisms_a.take(a),
            "organism_b": organisms_b.take(b),
            "n_shared": intersection[a, b].astype(np.int64),
            "jaccard": (intersection / union)[a, b],
            "cosine": (counts_a @ counts_b.T / norm_products)[a, b],
        }
    )


def compute_similarity(summary: DataFrame, tile_side: int = 256) -> DataFrame:
    """Compute the shared family count, Jaccard index and cosine similarity for each dataset pair.

    Cosine similarity is based on family counts. Each tile is computed by matrix multiplication, so
    a family present in every dataset costs no more than any other.
    """
    summary = checkpoint(summary)
    n_splits = compute_split_count(
        summary.select("organism").distinct().count(), tile_side
    )
    tiled_dfs = assign_tiles(
        summary, summary, ("organism", "organism"), (n_splits, n_splits)
    )
    # The result is symmetric, so only the upper-triangular tiles are needed.
    upper_tiles = tuple(
        df.filter(col(TILE_KEY[0]) <= col(TILE_KEY[1])) for df in tiled_dfs
    )
    pair_cols = ("organism_a", "organism_b")
    pairs = compare_tiles(upper_tiles, _compare_profiles, _SIMILARITY_SCHEMA)
    return pairs.withColumns(
        dict(zip(pair_cols, (least(*pair_cols), greatest(*pair_cols))))
    )
