"""DuckDB SQL reference queries for some of the corpus reports. Tests compare each report with its reference query."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest(
        [array_to_string(words[i + 1:i + 10], ' ') FOR i IN range(greatest(len(words) - 9, 1))]
    ) AS passage
    FROM texts
    WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id AS doc_id, unnest(range(len(words) - size + 1)) AS start, unnest(
        [array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]
    ) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), passages AS (
    SELECT *, md5_number(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )) AS passage
    FROM words
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (
        SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
        FROM passages
    )
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]
    ) AS shingles
    FROM texts
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM entries AS one JOIN entries AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached (doc_id, source) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT partner, source FROM reached JOIN links USING (doc_id) WHERE source < partner
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(source) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
