-- uses: delivered_titles
WITH titles AS (
    SELECT tconst, primary_title, start_year FROM delivered_titles
    WHERE title_type IN ('movie', 'tvSeries') ORDER BY num_votes DESC NULLS LAST, tconst LIMIT 200
),
people AS (
    SELECT nconst FROM (SELECT DISTINCT * FROM title_principals) SEMI JOIN titles USING (tconst)
    WHERE category IN ('actor', 'actress', 'director') GROUP BY nconst ORDER BY count(*) DESC, nconst LIMIT 200
)
SELECT 'title' AS kind, tconst AS entity_id, primary_title AS entity_name, start_year FROM titles
UNION SELECT 'person', nconst, primary_name, NULL FROM people JOIN name_basics USING (nconst)
