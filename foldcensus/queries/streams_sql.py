"""DuckDB SQL equivalents of the final results of :mod:`foldcensus.queries.streams`."""

from foldcensus.queries.annotation_sql import RUN_TOOL_BATCHES
from foldcensus.queries.calls_sql import NEW_VALID_HITS, SEARCHED_PROTEINS
from foldcensus.queries.embeddings_sql import BEST_MATCHES
from foldcensus.queries.monitoring_sql import (
    failure_panel,
    memory_panel_sql,
    counter_rates_sql,
)
from foldcensus.queries.proteins_sql import DATASET_PLDDT_STATS
from foldcensus.queries.shared_sql import VALID_HITS
from foldcensus.queries.validation_sql import OBJECTS

_ON_TIME = (
    "(SELECT * FROM metric_samples WHERE epoch_us(received_at) - epoch_us(ts) <= 600e6)"
)

STREAM_ANNOTATE_FILES = f"""
    SELECT organism, family AS cath_code, count(*) AS count, count(DISTINCT path) AS n_files
    FROM ({RUN_TOOL_BATCHES}) GROUP BY ALL
"""

STREAM_OUTPUT_COMPLETENESS = f"""
    SELECT organism, count(*) AS n_inputs, count(*) FILTER (len(kinds) = 4) AS n_reported,
           count(*) FILTER (kinds = ['input', 'segment']) AS n_segment_only,
           count(*) FILTER (kinds = ['input']) AS n_waiting,
           n_inputs - n_reported - n_segment_only - n_waiting AS n_partial
    FROM (SELECT organism, list(kind ORDER BY kind) AS kinds FROM {OBJECTS} GROUP BY organism, id)
    WHERE list_contains(kinds, 'input') GROUP BY organism
"""

STREAM_MERGE_TOOL_RESULTS = f"""
    SELECT organism, protein_id, call_id, count(cath_id) AS n_hits, avg(plddt) AS mean_plddt
    FROM {SEARCHED_PROTEINS} LEFT JOIN {NEW_VALID_HITS} USING (organism, protein_id, call_id) GROUP BY ALL
"""

STREAM_FAMILY_SUMMARY = f"""
    SELECT organism, cath_id AS cath_code, count(*) AS count, max(written_at) AS last_written_at
    FROM {VALID_HITS} GROUP BY ALL
"""

STREAM_DATASET_STATS = f"SELECT * EXCLUDE (n_scored) FROM ({DATASET_PLDDT_STATS})"

STREAM_LIBRARY_SEARCH = (
    f"SELECT domain_id, organism, target_id, cath_id, score FROM {BEST_MATCHES}"
)

STREAM_COUNTER_RATES = counter_rates_sql(_ON_TIME)

STREAM_FAILURE_RATE = failure_panel(_ON_TIME)

STREAM_MEMORY_USAGE = f"""
    SELECT *, coalesce(pct > 80, false) AS alert FROM ({memory_panel_sql(_ON_TIME)})
"""

STREAM_SCRAPE_GAPS = f"""
    SELECT instance, ts AS last_seen, lead(ts) OVER (PARTITION BY instance ORDER BY ts) AS back_at,
           (epoch_us(back_at) - epoch_us(ts)) / 1e6 AS gap_seconds
    FROM (SELECT DISTINCT instance, ts FROM {_ON_TIME}) QUALIFY gap_seconds > 60
"""
