"""DuckDB reference queries for the exact searches in :mod:`foldcensus.queries.embeddings`."""

from foldcensus.queries.shared_sql import (
    VALID_HITS,
    dataset_totals_sql,
    finite_or_null_sql,
)


def usable_embeddings_sql(table: str) -> str:
    """Return a subquery of rows with a valid embedding, cast to double precision as ``vector``."""
    return f"""(
        SELECT * EXCLUDE (embedding), TRY_CAST(embedding AS DOUBLE[64]) AS vector FROM {table}
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
          AND len([x FOR x IN embedding IF x <> 0]) > 0
    )"""


LIBRARY_SEARCH_TOP_K = f"""
    WITH domains AS MATERIALIZED {usable_embeddings_sql("domain_vectors")},
    entries AS MATERIALIZED {usable_embeddings_sql("domain_library")}
    SELECT domain_id,
           (row_number() OVER (PARTITION BY domain_id ORDER BY score DESC, target_id))::INT AS rank,
           organism, query, target_id, cath, score
    FROM (
        SELECT domain_id, organism, query, target_id, cath,
               array_cosine_similarity(domains.vector, entries.vector) AS score
        FROM domains JOIN entries ON array_cosine_similarity(domains.vector, entries.vector) >= 0.7
    ) QUALIFY rank <= 5
"""

BEST_MATCHES = f"""(
    SELECT domain_id, organism, query, dom_plddt, target_id, cath_id, score
    FROM {usable_embeddings_sql("domain_vectors")} LEFT JOIN (
        SELECT domain_id, target_id, coalesce(cath, 'None') AS cath_id, score
        FROM ({LIBRARY_SEARCH_TOP_K}) WHERE rank = 1
    ) USING (domain_id)
)"""

SEARCH_AND_SUMMARIZE = f"""
    WITH matches AS MATERIALIZED {BEST_MATCHES},
    hits AS (
        SELECT *, split_part(query, '_merizo_', 1) AS protein_id, {finite_or_null_sql("dom_plddt")} AS plddt
        FROM matches WHERE cath_id IS NOT NULL
    )
    SELECT organism, coalesce(n_domains, 0) AS n_domains, coalesce(n_hits, 0) AS n_hits,
           coalesce(n_proteins, 0) AS n_proteins, coalesce(n_families, 0) AS n_families,
           mean_plddt, plddt_std
    FROM (SELECT DISTINCT organism FROM domain_vectors)
    LEFT JOIN (SELECT organism, count(*) AS n_domains FROM matches GROUP BY ALL) USING (organism)
    LEFT JOIN {dataset_totals_sql("hits")} USING (organism)
"""

SEARCH_AGREEMENT = f"""
    SELECT organism, count(*) FILTER (cath_id = tool) AS n_agree,
           count(*) FILTER (cath_id <> tool) AS n_differ,
           count(cath_id) FILTER (tool IS NULL) AS n_search_only,
           count(tool) FILTER (cath_id IS NULL) AS n_tool_only,
           count(*) FILTER (cath_id IS NULL AND tool IS NULL) AS n_neither
    FROM {BEST_MATCHES} LEFT JOIN (
        SELECT organism, query, arg_min(cath_id, hit_id) AS tool FROM {VALID_HITS} GROUP BY ALL
    ) USING (organism, query) GROUP BY ALL
"""
