"""Jobs that search and cluster domain embeddings."""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldcensus.plans import embedding_search
from foldcensus.plans.folders import Folders
from foldcensus.runtime import checkpoint, checkpoint_if_small, repartition_if_needed
from foldcensus.sources.tables import read_table
from foldcensus.vectors import neighbours
from foldcensus.vectors.embeddings import filter_valid_embeddings, create_vector_df
from foldcensus.vectors.exact import MIN_SCORE, Library
from foldcensus.vectors.index import LibraryIndex
from foldcensus.vectors.kmeans import fit_clusters

_log = logging.getLogger(__name__)


def _read_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "domain_vectors")


def _read_library(spark: SparkSession, data_dir: str) -> Library:
    return Library(read_table(spark, data_dir, "domain_library"))


def library_search_top_k(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    k: int = 5,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Find the top ``k`` library entries for each domain by exact cosine similarity of embeddings.

    Matches below ``min_score`` are dropped. The rest are saved in the hit schema, so that reports
    can be built from them.
    """
    domains = _read_domains(spark, data_dir)
    library = _read_library(spark, data_dir)
    folders = Folders.of_run(spark, out)
    hits = embedding_search.store_matches(domains, library, folders, k, min_score)
    return hits.select(
        "domain_id", "rank", "organism", "query", "target_id", "cath", "score"
    )


def search_and_summarize(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Produce family summaries and statistics using the embedding search instead of the tool.

    Each domain's best match is treated as its only hit. Returns one row of totals per dataset.
    """
    domains = _read_domains(spark, data_dir)
    library = _read_library(spark, data_dir)
    totals = embedding_search.annotate_embeddings(
        domains, library, Folders.of_run(spark, out)
    )
    count_columns = ("n_domains", "n_hits", "n_proteins", "n_families")
    return totals.select("organism", *count_columns, "mean_plddt", "plddt_std")


def search_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the families assigned by the embedding search and the tool, per dataset.

    Counts the domains where they agree, disagree, or where only one or neither finds a match. This
    shows how reliably the cheaper embedding search can replace the tool.
    """
    hits = read_table(spark, data_dir, "search_hits")
    return embedding_search.compute_agreement(
        _read_domains(spark, data_dir), _read_library(spark, data_dir), hits
    )


def approx_library_search(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 0
) -> DataFrame:
    """Find each domain's best library entry using approximate nearest-neighbour search.

    The index is saved and reused until the library changes. The fraction of pairs compared is
    saved in the ``search_effort`` table.
    """
    folders = Folders.of_run(spark, out)
    library = read_table(spark, data_dir, "domain_library")
    index = LibraryIndex.of(library, folders.table(spark, "library_index"), seed)
    matches = checkpoint(index.search(_read_domains(spark, data_dir), seed=seed))
    search_stats = folders.table(spark, "search_effort").replace(index.effort(matches))
    _log.info("search effort: %s", search_stats.first())
    return matches.drop("n_compared")


def novel_domain_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Cluster the domains with no library match to find potential novel folds.

    A large cluster, especially one that spans datasets, is a candidate for a new family.
    """
    domains = _read_domains(spark, data_dir)
    library = _read_library(spark, data_dir)
    return neighbours.find_novel_clusters(repartition_if_needed(domains), library, seed)


def cross_dataset_best_matches(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Find each domain's nearest neighbour in a different dataset.

    These pairs suggest related proteins across organisms. The search is approximate, but each score
    is the exact cosine similarity of its pair.
    """
    return neighbours.find_closest_counterparts(
        _read_domains(spark, data_dir), seed=seed
    )


def cluster_domain_vectors(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    n_clusters: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Cluster the embeddings with k-means to provide a coarse grouping for exploration.

    Returns each domain's cluster and its distance from the centroid. The centroids are saved in the
    ``cluster_centres`` table.
    """
    domains = checkpoint_if_small(
        filter_valid_embeddings(_read_domains(spark, data_dir)).select(
            "domain_id", "embedding"
        )
    )
    clustering = fit_clusters(domains, n_clusters, seed)
    cluster_ids = np.arange(len(clustering.centres), dtype=np.int32)
    centroids = create_vector_df(
        spark, "centre", clustering.centres, cluster_no=cluster_ids
    )
    Folders.of_run(spark, out).table(spark, "cluster_centres").replace(centroids)
    return clustering.assign(domains)
