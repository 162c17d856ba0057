-- uses: rated_films, clean_credits, clean_crew
SELECT nconst, tconst, string_agg(role, '+' ORDER BY role) AS roles, average_rating, num_votes
FROM (
    SELECT tconst, nconst, CASE category WHEN 'director' THEN 'direct' WHEN 'writer' THEN 'write' ELSE 'act' END AS role
    FROM clean_credits WHERE category IN ('actor', 'actress', 'self', 'director', 'writer')
    UNION SELECT tconst, unnest(string_split(directors, ',')), 'direct' FROM clean_crew
    UNION SELECT tconst, unnest(string_split(writers, ',')), 'write' FROM clean_crew
)
JOIN rated_films USING (tconst)
WHERE num_votes >= 100
GROUP BY ALL
