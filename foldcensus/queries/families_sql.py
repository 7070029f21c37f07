"""DuckDB SQL equivalents of the queries in :mod:`foldcensus.queries.families`."""

from foldcensus.queries.shared_sql import (
    CHOPPING_RANGES,
    CLASSIFIED_HITS,
    VALID_HITS,
    finite_or_null_sql,
)

FAMILY_SUMMARY = f"""
    SELECT organism, cath_id AS cath_code, count(*) AS count FROM {VALID_HITS} GROUP BY ALL
"""

TOP_FAMILIES = f"""
    SELECT organism, (row_number() OVER ranked)::INT AS rank, cath_id AS cath_code, n AS count,
           n / sum(n) OVER dataset AS share,
           sum(n) OVER ranked / sum(n) OVER dataset AS cumulative_share
    FROM (SELECT organism, cath_id, count(*) AS n FROM {CLASSIFIED_HITS} GROUP BY ALL)
    WINDOW dataset AS (PARTITION BY organism),
           ranked AS (PARTITION BY organism ORDER BY n DESC, cath_id)
    QUALIFY rank <= 10
"""

FAMILY_HIERARCHY_ROLLUP = f"""
    SELECT organism, level, array_to_string(pieces[:level], '.') AS prefix, count(*) AS n_hits,
           count(DISTINCT protein_id) AS n_proteins, count(*) / any_value(total) AS share
    FROM (
        SELECT organism, protein_id, string_split(cath_id, '.') AS pieces,
               count(*) OVER (PARTITION BY organism) AS total, unnest([1, 2, 3, 4]) AS level
        FROM {CLASSIFIED_HITS}
    )
    WHERE len(pieces) >= level GROUP BY ALL
"""

FAMILY_PROFILE = f"""
    WITH hits AS {CLASSIFIED_HITS}
    SELECT cath_id AS cath_code, count(*) AS n_hits,
           count(DISTINCT (organism, protein_id)) AS n_proteins,
           count(DISTINCT organism) AS n_organisms,
           n_organisms = (SELECT count(DISTINCT organism) FROM hits) AS is_core,
           avg(plddt) AS mean_plddt, median(plddt) AS median_plddt
    FROM hits GROUP BY cath_id
"""

LIBRARY_LABEL_DRIFT = f"""
    SELECT h.target_id, cath_id AS recorded_cath, l.cath AS current_cath,
           CASE WHEN l.target_id IS NULL THEN 'dropped' WHEN l.cath IS NULL THEN 'unlabelled'
                ELSE 'relabelled' END AS change,
           count(*) AS n_hits, count(DISTINCT (organism, protein_id)) AS n_proteins
    FROM {CLASSIFIED_HITS} h LEFT JOIN domain_library l ON h.target_id = l.target_id
    WHERE h.target_id IS NOT NULL AND cath_id IS DISTINCT FROM l.cath
    GROUP BY ALL
"""

FAMILY_ENRICHMENT = f"""
    WITH carriers AS (SELECT DISTINCT organism, protein_id, cath_id FROM {CLASSIFIED_HITS}),
    grid AS (
        SELECT organism, count(DISTINCT protein_id) AS size,
               unnest((SELECT list(DISTINCT cath_id) FROM carriers)) AS cath_id
        FROM carriers GROUP BY organism
    ),
    counts AS (
        SELECT organism, cath_id, size, count(protein_id) AS n
        FROM grid LEFT JOIN carriers USING (organism, cath_id) GROUP BY ALL
    )
    SELECT organism, cath_id AS cath_code, n AS n_proteins, n / size AS share,
           (sum(n) OVER w - n) / nullif(sum(size) OVER w - size, 0) AS rest_share,
           share / nullif(rest_share, 0) AS fold
    FROM counts WINDOW w AS (PARTITION BY cath_id)
"""

ORGANISM_SIMILARITY = f"""
    WITH profiles AS (SELECT organism, cath_id, count(*) AS n FROM {CLASSIFIED_HITS} GROUP BY ALL),
    sizes AS (
        SELECT organism, count(*) AS n_families, sqrt(sum(n * n)) AS norm FROM profiles GROUP BY ALL
    )
    SELECT a.organism AS organism_a, b.organism AS organism_b, count(y.n) AS n_shared,
           n_shared / (any_value(a.n_families + b.n_families) - n_shared) AS jaccard,
           coalesce(sum(x.n * y.n), 0) / any_value(a.norm * b.norm) AS cosine
    FROM sizes a JOIN sizes b ON a.organism < b.organism
    JOIN profiles x ON x.organism = a.organism
    LEFT JOIN profiles y ON y.organism = b.organism AND y.cath_id = x.cath_id
    GROUP BY a.organism, b.organism
"""

BEST_HIT_PER_DOMAIN = f"""
    SELECT organism, query, hit_id, target_id, cath_id,
           count(DISTINCT hit_id) OVER w AS n_hits, count(DISTINCT cath_id) OVER w AS n_families
    FROM {CLASSIFIED_HITS}
    WINDOW w AS (PARTITION BY organism, query)
    QUALIFY row_number() OVER (
        w ORDER BY {finite_or_null_sql("max_tm")} DESC NULLS LAST, {finite_or_null_sql("emb_score")} DESC NULLS LAST, hit_id
    ) = 1
"""

DOMAIN_ARCHITECTURES = f"""
    WITH domains AS (
        SELECT * FROM {CLASSIFIED_HITS} SEMI JOIN {CHOPPING_RANGES} USING (chopping)
        QUALIFY row_number() OVER (PARTITION BY organism, query ORDER BY hit_id) = 1
    )
    SELECT organism, architecture, n_domains, count(*) AS n_proteins
    FROM (
        SELECT organism, count(*)::INT AS n_domains,
               string_agg(cath_id, '>' ORDER BY split_part(chopping, '-', 1)::INT, query)
                   AS architecture
        FROM domains GROUP BY organism, protein_id
    ) GROUP BY ALL
"""

FAMILY_COOCCURRENCE = f"""
    WITH hits AS (SELECT DISTINCT organism, protein_id, query, cath_id FROM {CLASSIFIED_HITS})
    SELECT a.cath_id AS family_a, b.cath_id AS family_b,
           count(DISTINCT (organism, protein_id)) AS n_proteins,
           count(DISTINCT organism) AS n_organisms
    FROM hits a JOIN hits b USING (organism, protein_id)
    WHERE a.cath_id < b.cath_id AND a.query <> b.query
    GROUP BY ALL
"""

RESOLVE_AMBIGUOUS_FAMILIES = f"""
    WITH RECURSIVE candidates AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY organism, query) AS n_rivals
        FROM (SELECT DISTINCT organism, query, cath_id FROM {CLASSIFIED_HITS})
    ),
    estimates AS (
        SELECT DISTINCT 0 AS iteration, organism, cath_id, 1::DOUBLE AS abundance FROM candidates
        UNION ALL
        SELECT iteration + 1, organism, cath_id, sum(share)
        FROM (
            SELECT *, abundance / sum(abundance) OVER (PARTITION BY organism, query) AS share
            FROM estimates JOIN candidates USING (organism, cath_id) WHERE iteration < 10
        ) GROUP BY ALL
    )
    SELECT organism, cath_id AS cath_code, count(*) AS n_candidate_domains,
           count(*) FILTER (n_rivals = 1) AS n_sole_domains, abundance
    FROM estimates JOIN candidates USING (organism, cath_id)
    WHERE iteration = 10 GROUP BY ALL
"""

APPLY_LIBRARY_UPDATE = f"""
    WITH hits AS (
        SELECT stored.*, CASE WHEN stored.target_id IS NULL THEN cath_id
                              WHEN entry.target_id IS NOT NULL THEN coalesce(entry.cath, 'None')
                         END AS family
        FROM {VALID_HITS} AS stored
        LEFT JOIN domain_library AS entry ON stored.target_id = entry.target_id
    ), bodies AS (
        SELECT organism, protein_id,
               'cath_id,count' || string_agg(chr(10) || family || ',' || n, '' ORDER BY earliest)
                   AS body
        FROM (
            SELECT organism, protein_id, family, count(*) AS n, min(hit_id) AS earliest
            FROM hits WHERE family IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
    )
    SELECT * FROM (
        SELECT organism, protein_id, count(*) FILTER (family <> cath_id) AS n_relabelled,
               count(*) - count(family) AS n_dropped, count(family) AS n_hits,
               avg(plddt) FILTER (family IS NOT NULL) AS mean_plddt
        FROM hits GROUP BY ALL HAVING n_relabelled + n_dropped > 0
    ) LEFT JOIN bodies USING (organism, protein_id)
"""
