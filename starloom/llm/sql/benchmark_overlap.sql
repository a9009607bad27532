WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT DISTINCT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest([
        {place: i, phrase: array_to_string(words[i:i + width - 1], ' ')}
        FOR i IN range(1, len(words) - width + 2)], recursive := true)
    FROM texts, widths
    WHERE NOT is_item OR width = least(len(words), 13)
), matches AS (
    -- Windows that follow each other in both texts have the same shift and run.
    SELECT d.id AS doc_id, i.id AS item_id, d.place, d.width, d.place - i.place AS shift,
           d.place - row_number() OVER (PARTITION BY d.id, i.id, shift ORDER BY d.place) AS run
    FROM windows d JOIN windows i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
), passages AS (
    SELECT doc_id, item_id, range(min(place), max(place + width)) AS places
    FROM matches
    GROUP BY doc_id, item_id, shift, run
), hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(places)))) AS words_hit,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS items, max(len(places)) AS longest
    FROM passages
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
