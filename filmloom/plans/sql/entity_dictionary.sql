-- uses: delivered_titles
SELECT kind, entity_id, trim(lower(regexp_replace(entity_name, '[\s\v]*\([^)]*\)[\s\v]*$', '')), ' ') AS match_key,
       entity_name, CAST(votes AS BIGINT) AS votes
FROM (
    SELECT 'title' AS kind, tconst AS entity_id, primary_title AS entity_name, num_votes AS votes
    FROM delivered_titles
    WHERE title_type IN ('movie', 'tvSeries', 'tvMiniSeries', 'tvMovie') AND num_votes >= 5000
    UNION
    SELECT 'person', nconst, primary_name, max(num_votes)
    FROM title_principals
    JOIN (SELECT DISTINCT * FROM title_ratings) USING (tconst)
    JOIN (SELECT DISTINCT * FROM name_basics) USING (nconst)
    WHERE category IN ('actor', 'actress', 'director') AND num_votes >= 20000 GROUP BY ALL
)
WHERE length(match_key) > 2
