WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT CAST(item_id AS VARCHAR) AS item, words[start:start + 9] AS wanted
    FROM (SELECT item_id, words, unnest(generate_series(1, greatest(1, len(words) - 9))) AS start
          FROM texts WHERE item_id IS NOT NULL AND len(words) > 0)
), stretches AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start,
           unnest(list_transform(words, lambda word, at_word: words[at_word:at_word + width - 1])) AS wanted
    FROM texts, (SELECT DISTINCT len(wanted) AS width FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + len(wanted))) AS word FROM stretches JOIN windows USING (wanted)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
