"""Shared SQL fragments for the DuckDB equivalents of the Spark queries.

The SQL favours readability over performance and shares no logic with the Spark code.
"""


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that evaluates to ``expr`` if it is finite, and to null otherwise."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that parses the string ``expr`` as a finite decimal number, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = finite_or_null_sql(f"TRY_CAST({expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {number} END"


def labelled_hits_sql(hits: str) -> str:
    """Return a subquery that adds ``is_json``, ``cath_type`` and ``cath_id`` to ``hits``."""
    # DuckDB's JSON parser accepts trailing commas and NaN, so reject those outside string literals.
    return rf"""(
        SELECT *, json_type(cath) AS cath_type,
               CASE json_type(cath) WHEN 'VARCHAR' THEN cath ->> '$'
                                    WHEN 'NULL' THEN 'None' END AS cath_id
        FROM (
            SELECT *, document IS NOT NULL AS is_json,
                   list_reverse(json_extract(document, '$.*'))
                       [list_position(list_reverse(json_keys(document)), 'cath')] AS cath
            FROM (
                SELECT *, CASE WHEN json_valid(metadata) AND NOT regexp_matches(
                    regexp_replace(metadata, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[}}\]]|(?i)nan|inf'
                ) THEN metadata END AS document
                FROM {hits}
            )
        )
    )"""


def dataset_totals_sql(hits: str, protein_key: str = "protein_id") -> str:
    """Return a subquery of per-dataset totals and statistics from valid hits with a ``plddt``."""
    return f"""(
        SELECT organism, n_proteins, n_hits, n_families, mean_plddt, plddt_std
        FROM (
            SELECT organism, count(*) AS n_proteins, avg(mean) AS mean_plddt,
                   stddev_pop(mean) AS plddt_std
            FROM (SELECT organism, avg(plddt) AS mean FROM {hits} GROUP BY organism, {protein_key})
            GROUP BY ALL
        )
        JOIN (
            SELECT organism, count(*) AS n_hits, count(DISTINCT cath_id) AS n_families
            FROM {hits} GROUP BY ALL
        ) USING (organism)
    )"""


TOTALS_OR_ZERO = """
    coalesce(n_proteins, 0) AS n_proteins, coalesce(n_hits, 0) AS n_hits,
    coalesce(n_families, 0) AS n_families, mean_plddt, plddt_std
"""

HITS = f"""(
    SELECT *, split_part(query, '_merizo_', 1) AS protein_id, {finite_or_null_sql("dom_plddt")} AS plddt
    FROM search_hits
)"""
VALID_HITS = f"(SELECT * FROM {labelled_hits_sql(HITS)} WHERE cath_id IS NOT NULL)"
CLASSIFIED_HITS = (
    f"(SELECT * FROM {labelled_hits_sql(HITS)} WHERE cath_type = 'VARCHAR')"
)

CHOPPING_RANGES = """(
    SELECT chopping, TRY_CAST(split_part(span, '-', 1) AS INT) AS low,
           TRY_CAST(split_part(span, '-', 2) AS INT) AS high
    FROM (
        SELECT chopping, unnest(string_split(chopping, '_')) AS span
        FROM (SELECT DISTINCT chopping FROM search_hits)
    )
    QUALIFY bool_and(regexp_full_match(span, '[0-9]{1,9}-[0-9]{1,9}') AND low <= high)
        OVER (PARTITION BY chopping)
)"""
