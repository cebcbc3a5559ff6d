"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

ARCHIVED_PAGES = """
WITH sized AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes FROM pages
), grouped AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS largest,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest AS revisits
    FROM sized
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, largest, NULL) AS refers_to
FROM grouped
"""

_WORDS = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"""

CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0
), windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)])
            AS passage
    FROM items
), passages AS (
    SELECT doc, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)])
            AS passage
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc, item_id, unnest(range(start, start + size)) AS word
    FROM passages JOIN windows USING (passage)
), found AS (
    SELECT doc, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM hits GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc)
"""
