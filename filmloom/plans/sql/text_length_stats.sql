-- uses: enrich_films, enrich_people
SELECT text_kind, count(words) AS n_texts, quantile_cont(words, 0.5) AS median_words,
       quantile_cont(words, 0.1) AS p10_words,
       quantile_cont(words, 0.9) AS p90_words, max(words) AS max_words
FROM (VALUES ('synopsis'), ('biography')) AS t(text_kind)
LEFT JOIN (
    SELECT text_kind, len(regexp_extract_all(text, '[^\s\v\x{85}\pZ]+')) AS words
    FROM (
        SELECT 'synopsis' AS text_kind, tconst, synopsis AS text FROM enrich_films
        UNION SELECT 'biography', nconst, biography FROM enrich_people
    )
) USING (text_kind)
GROUP BY text_kind
