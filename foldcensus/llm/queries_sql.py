"""DuckDB reference queries for the corpus query columns that can be computed exactly in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size,
       sum(len({_WORDS_SQL})) OVER (PARTITION BY source)::BIGINT AS source_size
FROM documents
"""

LICENSE_MENTIONS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), labelled AS (
    SELECT row, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public'
             AND lead(word, 2) OVER text = 'license' THEN 'gpl'
    END AS label
    FROM placed WINDOW text AS (PARTITION BY row ORDER BY place)
), mentions AS (
    SELECT row, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM labelled WHERE label IS NOT NULL GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM docs LEFT JOIN mentions USING (row)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
    FROM pages
), decided AS (
    SELECT *, payload_bytes >= 1000 AND newest IS DISTINCT FROM page_id AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, newest, NULL) AS refers_to
FROM decided
"""

QUALITY_COUNTS_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_WORDS_SQL} AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT row, place, list(word) OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS content
    FROM placed
), repeated AS (
    SELECT row, place FROM windows WHERE len(content) = 8
    QUALIFY count(*) OVER (PARTITION BY row, content) > 1
), covered AS (
    SELECT row, count(DISTINCT place + step) AS n_covered FROM repeated, range(8) AS steps(step)
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row)
"""
