-- uses: film_language_claims, clean_alternative_titles
SELECT tconst, primary_title, coalesce(claimed, []) AS claimed,
       CASE language WHEN 'zh' THEN 'cmn' ELSE language END AS voted_language
FROM successful_films
LEFT JOIN (
    SELECT tconst, list(DISTINCT CASE language_code WHEN 'zh' THEN 'cmn' ELSE language_code END) AS claimed
    FROM film_language_claims WHERE language_code IS NOT NULL GROUP BY tconst
) USING (tconst)
LEFT JOIN (
    SELECT tconst, language
    FROM successful_films JOIN clean_alternative_titles
        ON title_id = tconst AND lower(trim(title, ' ')) = lower(trim(original_title, ' '))
    WHERE language IS NOT NULL GROUP BY tconst, language
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY count(*) DESC, language) = 1
) USING (tconst)
