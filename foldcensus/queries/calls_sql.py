"""DuckDB reference queries for :mod:`foldcensus.queries.calls`."""

from foldcensus.queries.shared_sql import (
    HITS,
    TOTALS_OR_ZERO,
    VALID_HITS,
    dataset_totals_sql,
    parse_decimal_sql,
    labelled_hits_sql,
)


def _lines(column: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT call_id, organism, grid[1] AS header, unnest(grid[2:]) AS cells,
                   unnest(range(1, len(grid)))::INT AS line_no
            FROM (
                SELECT call_id, organism, [
                    [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                     FOR cell IN string_split(line, chr(9))]
                    FOR line IN string_split({column}, chr(10)) IF line <> ''
                ] AS grid
                FROM tool_calls WHERE exit_code = 0
            )
        ) WHERE len(cells) = len(header)
    )"""


def _cell_sql(name: str) -> str:
    return f"nullif(cells[list_position(header, '{name}')], '')"


def _int_cell_sql(name: str) -> str:
    return f"CASE WHEN regexp_full_match({_cell_sql(name)}, '[0-9]{{1,9}}') THEN {_cell_sql(name)}::INT END"


def _tsv_line_sql(cells: str) -> str:
    return f"""array_to_string([
        CASE WHEN contains(cell, '"') THEN '"' || replace(cell, '"', '""') || '"' ELSE cell END
        FOR cell IN {cells}
    ], chr(9)) || chr(10)"""


PARSE_SEARCH_OUTPUT = f"""
    SELECT call_id, line_no, organism, {_cell_sql("query")} AS query,
           {_cell_sql("target_id")} AS target_id, {_cell_sql("metadata")} AS metadata,
           {parse_decimal_sql(_cell_sql("dom_plddt"))} AS dom_plddt
    FROM {_lines("search_tsv")}
"""

PARSE_SEGMENT_OUTPUT = f"""
    SELECT call_id, line_no, organism, {_cell_sql("filename")} AS filename,
           {_cell_sql("chopping")} AS chopping, {_int_cell_sql("nres")} AS nres, {_int_cell_sql("ndom")} AS ndom,
           {parse_decimal_sql(_cell_sql("runtime_s"))} AS runtime_s
    FROM {_lines("segment_tsv")}
"""

SEARCHED_PROTEINS = r"""(
    SELECT organism, regexp_replace(name, '\.pdb$', '') AS protein_id, max(call_id) AS call_id
    FROM (SELECT *, unnest(input_files) AS name FROM tool_calls WHERE exit_code = 0)
    WHERE name IS NOT NULL GROUP BY ALL
)"""

_NEW_HITS = f"""(
    SELECT * FROM (
        SELECT *, split_part(query, '_merizo_', 1) AS protein_id, dom_plddt AS plddt
        FROM ({PARSE_SEARCH_OUTPUT})
    ) SEMI JOIN {SEARCHED_PROTEINS} USING (organism, protein_id, call_id)
)"""
NEW_VALID_HITS = (
    f"(SELECT * FROM {labelled_hits_sql(_NEW_HITS)} WHERE cath_id IS NOT NULL)"
)

SPLIT_PROTEIN_FILES = f"""
    SELECT organism, protein_id || suffix AS object_key, count(*) AS n_lines,
           any_value({_tsv_line_sql("header")}) || string_agg({_tsv_line_sql("cells")}, '' ORDER BY line_no)
               AS content
    FROM (
        SELECT *, split_part({_cell_sql("query")}, '_merizo_', 1) AS protein_id, '_search.tsv' AS suffix
        FROM {_lines("search_tsv")}
        UNION ALL
        SELECT *, {_cell_sql("filename")}, '_segment.tsv' FROM {_lines("segment_tsv")}
    ) SEMI JOIN {SEARCHED_PROTEINS} USING (organism, protein_id, call_id)
    GROUP BY organism, protein_id, suffix
"""

PUBLISH_TOOL_RESULTS = f"""
    WITH hits AS {NEW_VALID_HITS}
    SELECT organism, coalesce(n_searched, 0) AS n_searched, {TOTALS_OR_ZERO}
    FROM (SELECT DISTINCT organism FROM tool_calls)
    LEFT JOIN (SELECT organism, count(*) AS n_searched FROM {SEARCHED_PROTEINS} GROUP BY ALL)
        USING (organism)
    LEFT JOIN {dataset_totals_sql("hits")} USING (organism)
"""

MERGE_RERUN_HITS = f"""
    SELECT organism, query, target_id, plddt AS dom_plddt, metadata, call_id FROM {_NEW_HITS}
    UNION ALL
    SELECT organism, query, target_id, plddt, metadata, NULL
    FROM {HITS} ANTI JOIN {SEARCHED_PROTEINS} USING (organism, protein_id)
"""

REFRESH_FAMILY_SUMMARY = f"""
    SELECT organism, cath_id AS cath_code, count(*) FILTER (NOT is_new) AS old_count,
           count(call_id) FILTER (NOT is_new) AS removed, count(*) FILTER (is_new) AS added,
           old_count - removed + added AS new_count
    FROM (
        SELECT organism, cath_id, call_id, false AS is_new
        FROM {VALID_HITS} LEFT JOIN {SEARCHED_PROTEINS} USING (organism, protein_id)
        UNION ALL
        SELECT organism, cath_id, call_id, true FROM {NEW_VALID_HITS}
    ) GROUP BY organism, cath_id
"""

FILE_OUTCOMES = """
    SELECT organism, file_name, count(*) AS n_calls, count(*) FILTER (attempt > 0) AS n_retries,
           CASE WHEN bool_or(exit_code = 0) THEN 'ok'
                WHEN bool_or(attempt >= 3 AND exit_code IS NOT NULL) THEN 'failed'
                ELSE 'unfinished' END AS status,
           first(exit_code ORDER BY call_id DESC) AS last_exit_code
    FROM (SELECT *, unnest(list_distinct(input_files)) AS file_name FROM tool_calls)
    WHERE file_name IS NOT NULL GROUP BY organism, file_name
"""

FAILURE_COUNTS = """
    SELECT instance, count(DISTINCT call_id) FILTER (attempt = 0) AS n_batches,
           count(DISTINCT call_id) FILTER (attempt = 0 AND exit_code <> 0) AS n_failed_batches,
           count(DISTINCT (organism, name))
               FILTER (attempt >= 3 AND exit_code <> 0 AND name IS NOT NULL) AS n_failed,
           'merizo_search_failed ' || n_failed AS metric_line
    FROM (SELECT *, unnest(list_append(input_files, NULL)) AS name FROM tool_calls)
    GROUP BY instance
"""

WORKER_THROUGHPUT = """
    SELECT instance, to_timestamp(floor(epoch(ended_at) / 3600) * 3600) AS hour_start,
           count(*) AS n_calls,
           coalesce(sum(len(input_files)) FILTER (exit_code = 0), 0)::BIGINT AS n_files_done,
           sum(seconds) AS tool_seconds,
           coalesce(sum(seconds) FILTER (exit_code <> 0), 0) AS wasted_seconds
    FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds FROM tool_calls)
    WHERE exit_code IS NOT NULL AND seconds >= 0 GROUP BY ALL
"""

RETRY_YIELD = """
    SELECT organism, attempt, count(*) AS n_calls, sum(len(input_files))::BIGINT AS n_files_tried,
           coalesce(sum(len(input_files)) FILTER (exit_code = 0), 0)::BIGINT AS n_files_done,
           coalesce(sum(seconds) FILTER (seconds > 0), 0) AS tool_seconds,
           tool_seconds / nullif(n_files_done, 0) AS seconds_per_file_done
    FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds FROM tool_calls)
    GROUP BY organism, attempt
"""
