"""DuckDB reference queries for :mod:`foldcensus.queries.annotation` run with the stub tool."""

from foldcensus.queries.shared_sql import (
    TOTALS_OR_ZERO,
    dataset_totals_sql,
    parse_decimal_sql,
)
from foldcensus.queries.validation_sql import OBJECTS

STRUCTURE_FILES = """(
    SELECT *, regexp_matches(content, '(?m)^END') AS is_whole
    FROM structure_files WHERE ends_with(path, '.pdb')
)"""

RUN_TOOL_BATCHES = f"""
    SELECT path, (atom_no // 50)::INT AS hit_no, organism, substr(atom, 18, 3) AS family,
           {parse_decimal_sql("trim(substr(atom, 61, 6), ' ')")} AS dom_plddt
    FROM (
        SELECT path, organism, unnest(atoms) AS atom, generate_subscripts(atoms, 1) AS atom_no
        FROM (
            SELECT *, [l FOR l IN string_split(content, chr(10)) IF l LIKE 'ATOM%'] AS atoms
            FROM {STRUCTURE_FILES} WHERE is_whole
        )
    ) WHERE atom_no % 50 = 0
"""

ANNOTATE_DATASET = f"""
    WITH hits AS (SELECT *, family AS cath_id, dom_plddt AS plddt FROM ({RUN_TOOL_BATCHES}))
    SELECT organism, n_files, n_failed, {TOTALS_OR_ZERO}
    FROM (
        SELECT organism, count(path) AS n_files, count(*) FILTER (NOT is_whole) AS n_failed
        FROM dataset_configs LEFT JOIN {STRUCTURE_FILES} USING (organism) GROUP BY ALL
    ) LEFT JOIN {dataset_totals_sql("hits", "path")} USING (organism)
"""

ANNOTATE_DATASET_TRIAL = f"""
    SELECT path, organism, CASE WHEN is_whole THEN 'ok' ELSE 'failed' END AS status,
           count(hit_no) AS n_hits, avg(dom_plddt) AS mean_plddt
    FROM (SELECT * FROM {STRUCTURE_FILES} ORDER BY path LIMIT 100)
    LEFT JOIN ({RUN_TOOL_BATCHES}) USING (path, organism) GROUP BY ALL
"""

RESUME_ANNOTATION = f"""
    WITH outputs AS (
        SELECT organism, 's3a://' || input_bucket || '/' || id || '.pdb' AS path,
               max(modified_at) FILTER (kind = 'segment') AS segmented_at,
               count(*) FILTER (kind IN ('search', 'parsed')) AS n_others
        FROM {OBJECTS} JOIN dataset_configs USING (organism) GROUP BY ALL
    )
    SELECT path, organism,
           CASE WHEN segmented_at >= modified_at AND n_others <> 1 THEN 'skipped'
                WHEN is_whole THEN 'ok' ELSE 'failed' END AS status,
           CASE WHEN status = 'ok' THEN len(regexp_extract_all(content, '(?m)^ATOM')) // 50 END
               AS n_hits
    FROM {STRUCTURE_FILES} JOIN dataset_configs USING (organism) LEFT JOIN outputs USING (organism, path)
    WHERE starts_with(path, 's3a://' || input_bucket || '/')
"""

RUN_CONFIGURED_DATASETS = f"""
    WITH inputs AS (
        SELECT configs.organism, path, 's3a://' || output_bucket || '/'
               || left(path, -4)[length('s3a://' || input_bucket || '/') + 1:] AS stem
        FROM dataset_configs AS configs
        JOIN {STRUCTURE_FILES} ON is_whole AND starts_with(path, 's3a://' || input_bucket || '/')
    ), hits AS (
        SELECT inputs.organism, stem, family FROM inputs JOIN ({RUN_TOOL_BATCHES}) USING (path)
    )
    SELECT organism, stem || '_segment.tsv' AS path, 'segment' AS kind, 1::BIGINT AS n_records
    FROM inputs
    UNION ALL SELECT organism, stem || '_search.tsv', 'search', count(*) FROM hits GROUP BY ALL
    UNION ALL
    SELECT organism, stem || '.parsed', 'parsed', count(DISTINCT family) FROM hits GROUP BY ALL
    UNION ALL
    SELECT organism, 's3a://cath-summary/' || organism || '_cath_summary.csv', 'summary',
           count(DISTINCT family)
    FROM dataset_configs LEFT JOIN hits USING (organism) GROUP BY ALL
"""
