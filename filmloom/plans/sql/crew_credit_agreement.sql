-- uses: rated_films, clean_crew, clean_credits
WITH listed AS (
    SELECT tconst, 'director' AS category, unnest(string_split(directors, ',')) AS nconst, true AS in_crew
    FROM clean_crew
    UNION SELECT tconst, 'writer', unnest(string_split(writers, ',')), true FROM clean_crew
),
credited AS (
    SELECT DISTINCT tconst, category, nconst, true AS in_credits FROM clean_credits
    WHERE category IN ('director', 'writer')
)
SELECT CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade, category,
       count(*) FILTER (in_crew AND in_credits) AS in_both, count(*) FILTER (in_credits IS NULL) AS crew_only,
       count(*) FILTER (in_crew IS NULL) AS credits_only, 100 * in_both / count(*) AS pct_in_both
FROM (SELECT * FROM listed FULL JOIN credited USING (tconst, category, nconst)) JOIN rated_films USING (tconst)
WHERE num_votes >= 100
GROUP BY decade, category
