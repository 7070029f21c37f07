"""DuckDB SQL equivalents of the queries in :mod:`foldcensus.queries.structures`."""

from foldcensus.queries.annotation_sql import STRUCTURE_FILES
from foldcensus.queries.shared_sql import CHOPPING_RANGES, HITS, parse_decimal_sql

_RESIDUES = f"""(
    SELECT path, {parse_decimal_sql("trim(substr(line, 61, 6), ' ')")} AS score,
           CASE WHEN regexp_full_match(substr(line, 23, 4), ' *[+-]?[0-9]+ *')
                THEN substr(line, 23, 4)::INT END AS number
    FROM (SELECT path, unnest(string_split(content, chr(10))) AS line FROM structure_files)
    WHERE line LIKE 'ATOM%' AND len(line) >= 66 AND trim(substr(line, 13, 4), ' ') = 'CA'
)"""

SCAN_STRUCTURE_FILES = """
    SELECT path, len(string_split(content, chr(10))) - 1 AS n_newlines, md5(content) AS content_md5
    FROM structure_files
    WHERE list_bool_and([
        left(step, 1) NOT IN ('', '_', '.')
        FOR step IN string_split(regexp_replace(path, '^s3a://', ''), '/')
    ])
"""

STRUCTURE_CONFIDENCE = f"""
    SELECT f.path, organism, count(r.path) AS n_residues, count(score) AS n_scored,
           avg(score) AS mean_plddt, avg((score >= 70)::INT) AS confident_share, is_whole
    FROM {STRUCTURE_FILES} f LEFT JOIN {_RESIDUES} r ON f.path = r.path GROUP BY ALL
"""

AUDIT_DOMAIN_PLDDT = f"""
    WITH ranges AS {CHOPPING_RANGES},
    reported AS (
        SELECT path, query, chopping, h.organism, avg(plddt) AS reported_plddt
        FROM {HITS} h JOIN structure_files f
            ON h.organism = f.organism AND split_part(path, '/', -1) = protein_id || '.pdb'
        SEMI JOIN ranges USING (chopping) GROUP BY ALL
    ),
    measured AS (
        SELECT path, query, chopping, count(score) AS n, avg(score) AS measured_plddt
        FROM reported d JOIN {_RESIDUES} USING (path)
        WHERE EXISTS (FROM ranges WHERE chopping = d.chopping AND number BETWEEN low AND high)
        GROUP BY ALL
    )
    SELECT path, query, chopping, organism, coalesce(n, 0) AS n_residues, measured_plddt,
           reported_plddt,
           coalesce(round(abs(measured_plddt - reported_plddt), 6) > 5, false) AS suspect
    FROM reported LEFT JOIN measured USING (path, query, chopping)
"""

EXTRACT_DOMAIN_STRUCTURES = """
    WITH pieces AS (
        SELECT organism, filename, unnest(parts) AS chopping,
               generate_subscripts(parts, 1)::INT AS domain_no
        FROM (
            SELECT *, string_split(chopping, ',') AS parts FROM segment_rows
            QUALIFY row_number() OVER (
                PARTITION BY organism, filename ORDER BY written_at DESC, segment_id DESC
            ) = 1
        )
    ), spans AS (
        SELECT *, TRY_CAST(split_part(span, '-', 1) AS INT) AS low,
               TRY_CAST(split_part(span, '-', 2) AS INT) AS high
        FROM (SELECT *, unnest(string_split(chopping, '_')) AS span FROM pieces)
        QUALIFY bool_and(regexp_full_match(span, '[0-9]{1,9}-[0-9]{1,9}') AND low <= high)
            OVER (PARTITION BY chopping)
    ), atoms AS (
        SELECT *, CASE WHEN regexp_full_match(substr(line, 23, 4), ' *[+-]?[0-9]+ *')
                       THEN substr(line, 23, 4)::INT END AS number
        FROM (
            SELECT path, organism, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, string_split(content, chr(10)) AS lines FROM structure_files)
        ) WHERE line LIKE 'ATOM%' AND len(line) >= 66
    )
    SELECT path, domain_no, organism, chopping, count(*) AS n_atoms,
           md5(string_agg(line, chr(10) ORDER BY line_no) || chr(10) || 'END' || chr(10))
               AS content_md5
    FROM (
        SELECT DISTINCT path, domain_no, atoms.organism, chopping, line_no, line
        FROM atoms JOIN spans ON atoms.organism = spans.organism
            AND string_split(path, '/')[-1] = filename || '.pdb' AND number BETWEEN low AND high
    ) GROUP BY ALL
"""
