"""DuckDB SQL equivalents of the queries in :mod:`foldcensus.queries.validation`."""

from foldcensus.queries.shared_sql import HITS, labelled_hits_sql

OBJECTS = """(
    SELECT organism, kind, size_bytes, modified_at,
           substr(path, len(root) + 1, len(path) - len(root) - len(suffix)) AS id
    FROM (
        SELECT organism,
               unnest(['input', 'segment', 'search', 'parsed']) AS kind,
               unnest(['.pdb', '_segment.tsv', '_search.tsv', '.parsed']) AS suffix,
               's3a://' || unnest([input_bucket, output_bucket, output_bucket, output_bucket])
                   || '/' AS root
        FROM dataset_configs
    ) JOIN bucket_objects ON starts_with(path, root) AND ends_with(path, suffix)
    QUALIFY row_number() OVER (
        PARTITION BY organism, path ORDER BY modified_at DESC, size_bytes DESC
    ) = 1
)"""

_INPUTS_AND_OUTPUTS = f"""
    WITH objects AS {OBJECTS},
    inputs AS (SELECT * FROM objects WHERE kind = 'input'),
    outputs AS (SELECT * FROM objects WHERE kind <> 'input')
"""

OUTPUT_MANIFEST = f"""
    {_INPUTS_AND_OUTPUTS} SELECT organism, id, kind, size_bytes, modified_at FROM outputs
"""

ARTIFACT_CENSUS = f"""
    SELECT organism, kind, count(id) AS n_objects, count(*) FILTER (size_bytes = 0) AS n_empty,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM (SELECT organism, unnest(['segment', 'search', 'parsed']) AS kind FROM dataset_configs)
    LEFT JOIN {OBJECTS} USING (organism, kind) GROUP BY ALL
"""

MISSING_OUTPUTS = f"""
    {_INPUTS_AND_OUTPUTS}
    SELECT organism, id, unnest(['segment', 'search', 'parsed']) AS kind FROM inputs
    EXCEPT SELECT organism, id, kind FROM outputs
"""

ORPHAN_AND_STALE_OUTPUTS = f"""
    {_INPUTS_AND_OUTPUTS}
    SELECT organism, id, o.kind,
           CASE WHEN i.kind IS NULL THEN 'orphan' WHEN i.modified_at > o.modified_at THEN 'stale'
                WHEN o.size_bytes = 0 THEN 'empty' END AS problem
    FROM outputs o LEFT JOIN inputs i USING (organism, id) WHERE problem IS NOT NULL
"""

VALIDATE_DATASET = f"""
    SELECT organism, count(*) FILTER (kind = 'input') AS n_inputs,
           count(*) FILTER (kind = 'segment') AS n_segment,
           count(*) FILTER (kind = 'search') AS n_search,
           count(*) FILTER (kind = 'parsed') AS n_parsed,
           count(*) FILTER (kind = 'no segment') AS missing_segment,
           count(*) FILTER (kind = 'no search') AS missing_search,
           count(*) FILTER (kind = 'no parsed') AS missing_parsed,
           CASE WHEN missing_segment + missing_search + missing_parsed = 0 THEN 'complete'
                WHEN missing_segment > 0 THEN 'missing_segments'
                WHEN missing_search <> missing_parsed THEN 'inconsistent'
                ELSE 'needs_recheck' END AS verdict
    FROM dataset_configs LEFT JOIN (
        SELECT organism, kind FROM {OBJECTS}
        UNION ALL SELECT organism, 'no ' || kind FROM ({MISSING_OUTPUTS})
    ) USING (organism) GROUP BY organism
"""

PARTITION_ADVICE = f"""
    SELECT *, n_inputs / nullif(n_partitions, 0) AS files_per_partition,
           (n_inputs + 99) // 100 AS partitions_needed,
           partitions_needed > n_partitions AS is_too_coarse
    FROM (
        SELECT organism, count(*) FILTER (kind = 'input') AS n_inputs,
               coalesce(n_partitions, 300) AS n_partitions
        FROM dataset_configs LEFT JOIN {OBJECTS} USING (organism) GROUP BY ALL
    )
"""

REPAIR_PUBLISHED_OUTPUTS = f"""
    {_INPUTS_AND_OUTPUTS}, counted AS (
        SELECT inputs.organism, id, count(hit_id) AS n_search, count(cath_id) AS n_parsed,
               any_value(modified_at) AS input_at
        FROM inputs LEFT JOIN {labelled_hits_sql(HITS)} AS hits
            ON hits.organism = inputs.organism AND protein_id = id AND written_at >= modified_at
        GROUP BY ALL
    ), expected AS (
        SELECT organism, id, n_search, unnest(['segment', 'search', 'parsed']) AS kind,
               unnest([n_segment, n_search, n_parsed]) AS n_sources
        FROM (
            SELECT *, (
                SELECT least(count(*), 1) FROM segment_rows
                WHERE organism = counted.organism AND filename = id AND written_at >= input_at
            ) AS n_segment FROM counted
        )
    )
    SELECT organism, id, kind, n_sources, if(n_sources > 0, 'rebuilt', 'rerun') AS action
    FROM expected LEFT JOIN outputs USING (organism, id, kind)
    WHERE coalesce(size_bytes, 0) = 0 AND (kind = 'segment' OR n_search > 0 OR EXISTS (
        FROM outputs AS other
        WHERE other.organism = expected.organism AND other.id = expected.id
          AND other.kind <> 'segment'
    ))
"""
