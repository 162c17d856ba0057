-- uses: original_language
SELECT original_language AS claimed_language, count(*) AS n_films, count(voted_language) AS n_voted,
       count(*) FILTER (voted_language = original_language) AS n_agreeing,
       100 * n_agreeing / nullif(n_voted, 0) AS pct_agreeing
FROM original_language
WHERE language_source = 'wikidata'
GROUP BY claimed_language
