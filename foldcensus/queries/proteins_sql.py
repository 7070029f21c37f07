"""DuckDB SQL equivalents of the queries in :mod:`foldcensus.queries.proteins`."""

from foldcensus.queries.shared_sql import (
    CHOPPING_RANGES,
    HITS,
    VALID_HITS,
    dataset_totals_sql,
    labelled_hits_sql,
)

_LATEST_SEGMENTS = """(
    SELECT organism, filename AS protein_id, nres, ndom FROM segment_rows
    QUALIFY row_number() OVER (
        PARTITION BY organism, filename ORDER BY written_at DESC, segment_id DESC
    ) = 1
)"""

LABEL_HITS = f"""
    SELECT hit_id, organism, protein_id, cath_id,
           CASE WHEN cath_id IS NOT NULL THEN NULL
                WHEN coalesce(metadata, '') = '' THEN 'no_metadata'
                WHEN is_json THEN 'no_cath' ELSE 'bad_json' END AS reject_reason
    FROM {labelled_hits_sql(HITS)}
"""

PROTEIN_MEAN_PLDDT = f"""
    SELECT organism, protein_id, count(*) AS n_hits, count(plddt) AS n_scored,
           avg(plddt) AS mean_plddt
    FROM {VALID_HITS} GROUP BY ALL
"""

PROTEIN_FAMILY_COUNTS = f"""
    SELECT organism, protein_id, cath_id, count(*) AS count FROM {VALID_HITS} GROUP BY ALL
"""

PROTEIN_ANNOTATIONS = f"""
    SELECT organism, protein_id, n_hits, mean_plddt,
           to_json(map_from_entries(list((cath_id, n) ORDER BY first_hit)))::VARCHAR AS cath_counts
    FROM ({PROTEIN_MEAN_PLDDT}) JOIN (
        SELECT organism, protein_id, cath_id, count(*) AS n, min(hit_id) AS first_hit
        FROM {VALID_HITS} GROUP BY ALL
    ) USING (organism, protein_id) GROUP BY ALL
"""

DATASET_PLDDT_STATS = f"""
    SELECT organism, count(*) AS n_proteins, count(p.mean_plddt) AS n_scored,
           avg(p.mean_plddt) AS mean_plddt, stddev_pop(p.mean_plddt) AS plddt_std
    FROM ({PROTEIN_MEAN_PLDDT}) p GROUP BY ALL
"""

UPSERT_ORGANISM_STATS = f"""
    WITH updates AS ({DATASET_PLDDT_STATS})
    SELECT * FROM prior_stats ANTI JOIN updates USING (organism)
    UNION ALL
    SELECT organism, updates.mean_plddt, updates.plddt_std, note
    FROM updates LEFT JOIN prior_stats USING (organism)
"""

WRITE_PARSED_REPORTS = f"""
    WITH hits AS {VALID_HITS},
    means AS (
        SELECT organism, protein_id, fsum(plddt) / count(plddt) AS mean_plddt FROM hits GROUP BY ALL
    ),
    counts AS (
        SELECT organism, protein_id, cath_id, count(*) AS n, min(hit_id) AS first_hit
        FROM hits GROUP BY ALL
    )
    SELECT organism, protein_id || '.parsed' AS object_key, mean_plddt,
           '#' || protein_id || CASE WHEN mean_plddt = 0 THEN ' Results.mean plddt: 0'
               ELSE ' Results. mean plddt: ' || coalesce(mean_plddt::VARCHAR, 'nan') END AS header,
           'cath_id,count' || string_agg(chr(10) || cath_id || ',' || n, '' ORDER BY first_hit)
               AS body
    FROM means JOIN counts USING (organism, protein_id)
    GROUP BY organism, protein_id, mean_plddt
"""

SUMMARIZE_PUBLISHED_REPORTS = f"""
    SELECT * RENAME (n_proteins AS n_reports) FROM {dataset_totals_sql(VALID_HITS)}
"""

PLDDT_HISTOGRAM = f"""
    SELECT organism, bin_low::INT AS bin_low, count(*) FILTER (inside) AS n_proteins,
           avg(inside::INT) AS share
    FROM (
        SELECT organism, bin_low,
               (round(mean_plddt, 6) >= bin_low OR bin_low = 0)
               AND (round(mean_plddt, 6) < bin_low + 10 OR bin_low = 90) AS inside
        FROM (SELECT *, unnest(range(0, 100, 10)) AS bin_low FROM ({PROTEIN_MEAN_PLDDT}))
        WHERE mean_plddt IS NOT NULL
    ) GROUP BY ALL
"""

PROTEINS_WITHOUT_HITS = f"""
    SELECT *, CASE WHEN ndom = 0 THEN 'no_domains' WHEN ndom > 0 THEN 'no_match'
                   ELSE 'unknown' END AS reason
    FROM {_LATEST_SEGMENTS} ANTI JOIN {HITS} USING (organism, protein_id)
"""

RECONCILE_HITS_SEGMENTS = f"""
    SELECT organism, count(s.protein_id) AS n_segmented,
           count(s.protein_id) FILTER (n > 0) AS n_with_hits,
           count(*) FILTER (s.protein_id IS NULL) AS n_hits_only,
           coalesce(sum(ndom), 0)::BIGINT AS n_domains,
           coalesce(sum(n) FILTER (s.protein_id IS NOT NULL), 0)::BIGINT AS n_matched_domains,
           count(*) FILTER (n > ndom) AS n_excess
    FROM {_LATEST_SEGMENTS} s
    FULL JOIN (SELECT organism, protein_id, count(DISTINCT query) AS n FROM {HITS} GROUP BY ALL) h
        USING (organism, protein_id)
    GROUP BY ALL
"""

RESIDUE_COVERAGE = f"""
    WITH proteins AS (SELECT * FROM {_LATEST_SEGMENTS} WHERE nres > 0),
    covered AS (
        SELECT DISTINCT organism, protein_id,
               unnest(generate_series(greatest(low, 1), least(high, nres))) AS residue
        FROM proteins JOIN {HITS} USING (organism, protein_id)
        JOIN {CHOPPING_RANGES} USING (chopping)
    )
    SELECT organism, protein_id, nres, count(residue) AS n_covered,
           count(residue) / nres AS coverage
    FROM proteins LEFT JOIN covered USING (organism, protein_id)
    GROUP BY organism, protein_id, nres
"""
