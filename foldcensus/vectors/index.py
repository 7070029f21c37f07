"""Persisted inverted file (IVF) index of the library for approximate nearest neighbour search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
    xxhash64,
)

from foldcensus.runtime import checkpoint, checkpoint_if_small
from foldcensus.sinks.table import Table
from foldcensus.vectors.cells import (
    compare_in_cells,
    fit_cell_centroids,
    find_nearest_cells,
    estimate_n_probes,
    with_nearest_cells,
)
from foldcensus.vectors.embeddings import (
    to_matrix,
    to_raw_vectors,
    filter_valid_embeddings,
    create_vector_df,
)
from foldcensus.vectors.exact import MAX_BROADCAST_ENTRIES, MIN_SCORE, find_top_matches

_RESULT_SCHEMA = "domain_id bigint, target_id string, score double, n_compared bigint"


def _search_tile(domains: pa.Table, entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("target_id")
    query_idx, target_idx, scores, _ = find_top_matches(
        to_raw_vectors(domains), to_raw_vectors(entries)
    )
    return pa.table(
        {
            "domain_id": domains["domain_id"].take(query_idx),
            "target_id": entries["target_id"].take(target_idx),
            "score": scores,
            "n_compared": np.full(len(query_idx), entries.num_rows),
        }
    )


class LibraryIndex:
    """IVF index that stores the cell centroids and each library entry's cell in a single table."""

    def __init__(self, index_df: DataFrame):
        centroids = (
            index_df.filter(col("centre").isNotNull())
            .select("cell", "centre")
            .toArrow()
        )
        self._centres = to_matrix(centroids.sort_by("cell")["centre"])
        self._entries = index_df.filter(col("centre").isNull()).drop(
            "centre", "fingerprint"
        )
        self.n_entries = self._entries.count()

    @classmethod
    def of(cls, library: DataFrame, table: Table, seed: int = 0) -> "LibraryIndex":
        """Load the index from ``table``, building it first if it is missing or stale."""
        entries = filter_valid_embeddings(library).select("target_id", "embedding")
        fingerprint_expr = bit_xor(xxhash64(lit(seed), "target_id", "embedding"))
        n_entries, fingerprint = entries.agg(count("*"), fingerprint_expr).first()
        fingerprint_lit = lit(fingerprint).cast("long")
        if (
            not table.version
            or table.read().filter(col("fingerprint") == fingerprint_lit).isEmpty()
        ):
            centroids = fit_cell_centroids(entries, n_entries, "target_id", seed)
            cell_ids = np.arange(len(centroids), dtype=np.int32)
            centroids_df = create_vector_df(
                library.sparkSession, "centre", centroids, cell=cell_ids
            )
            assigned_df = with_nearest_cells(entries, centroids, 1).withColumn(
                "cell", col("cells")[0]
            )
            index_df = assigned_df.drop("cells").unionByName(
                centroids_df, allowMissingColumns=True
            )
            table.replace(index_df.withColumn("fingerprint", fingerprint_lit))
        return cls(table.read())

    def search(
        self,
        domains: DataFrame,
        recall: float = 0.98,
        seed: int = 0,
        max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Return the approximate nearest entry for each valid domain, with its exact ``score``.

        ``recall`` is the target fraction of domains with a true match that get their best match.
        ``n_compared`` is the number of entries each domain was compared with.
        """
        domains = checkpoint_if_small(
            filter_valid_embeddings(domains).select("domain_id", "embedding")
        )
        if not self.n_entries:
            empty_df = domains.sparkSession.createDataFrame([], _RESULT_SCHEMA)
            return domains.select("domain_id").unionByName(
                empty_df, allowMissingColumns=True
            )
        n_probes = estimate_n_probes(
            domains, self._entries, self._centres, MIN_SCORE, 1e-6, recall, seed
        )
        if self.n_entries <= max_broadcast_entries:
            return self._search_in_place(domains, n_probes)
        return self._search_by_shuffle(domains, n_probes)

    def effort(self, matches: DataFrame) -> DataFrame:
        """Return one row with the number and fraction of domain-entry pairs a search compared."""
        return matches.agg(
            count("*").alias("n_domains"),
            lit(self.n_entries).cast("long").alias("n_entries"),
            F.sum("n_compared").alias("n_pairs_compared"),
            try_divide(avg("n_compared"), lit(self.n_entries)).alias("share_compared"),
        )

    def _search_in_place(self, domains: DataFrame, n_probes: int) -> DataFrame:
        sort_keys = [("cell", "ascending"), ("target_id", "ascending")]
        entries = self._entries.toArrow().sort_by(sort_keys)
        offsets = np.searchsorted(
            entries["cell"].to_numpy(), np.arange(len(self._centres) + 1)
        )
        broadcast_index = domains.sparkSession.sparkContext.broadcast(
            (
                self._centres,
                offsets,
                entries["target_id"].combine_chunks(),
                to_raw_vectors(entries),
            )
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centroids, offsets, target_ids, targets = broadcast_index.value
            for batch in batches:
                queries = to_raw_vectors(batch)
                cells = find_nearest_cells(queries, centroids, n_probes)
                best_scores = np.full(len(queries), -np.inf)
                best_idx = np.full(len(queries), -1)
                for cell in np.unique(cells):
                    query_idx = np.flatnonzero(cells == cell) // cells.shape[1]
                    cell_targets = targets[offsets[cell] : offsets[cell + 1]]
                    rows, columns, scores, _ = find_top_matches(
                        queries[query_idx], cell_targets
                    )
                    is_better = scores > best_scores[query_idx[rows]]
                    improved_idx = query_idx[rows[is_better]]
                    best_scores[improved_idx] = scores[is_better]
                    best_idx[improved_idx] = offsets[cell] + columns[is_better]
                yield pa.record_batch(
                    {
                        "domain_id": batch["domain_id"],
                        "target_id": target_ids.take(
                            pa.array(best_idx, mask=best_idx < 0)
                        ),
                        "score": pa.array(best_scores, mask=best_idx < 0),
                        "n_compared": np.diff(offsets)[cells].sum(axis=1),
                    }
                )

        return domains.mapInArrow(search_batches, _RESULT_SCHEMA)

    def _search_by_shuffle(self, domains: DataFrame, n_probes: int) -> DataFrame:
        probes_df = checkpoint(with_nearest_cells(domains, self._centres, n_probes))
        queries = probes_df.select(
            "domain_id", "embedding", explode("cells").alias("cell")
        )
        id_columns = ("domain_id", "target_id")
        best_matches = (
            compare_in_cells(
                queries, self._entries, id_columns, _search_tile, _RESULT_SCHEMA
            )
            .groupBy("domain_id")
            .agg(
                min_by("target_id", struct(-col("score"), "target_id")).alias(
                    "target_id"
                ),
                F.max("score").alias("score"),
                F.sum("n_compared").alias("n_compared"),
            )
        )
        return probes_df.select("domain_id").join(best_matches, "domain_id", "left")
