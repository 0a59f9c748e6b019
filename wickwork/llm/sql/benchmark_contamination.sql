WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION
    SELECT false, doc_id, text FROM documents
),
worded AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
    FROM worded
    WHERE is_item AND len(words) > 0
),
runs AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM (SELECT * FROM worded WHERE NOT is_item) LEFT JOIN hits ON id = hits.doc_id
