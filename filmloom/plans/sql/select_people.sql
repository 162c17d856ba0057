-- uses: select_films, clean_credits
SELECT tconst, nconst, category, ordering
FROM (
    SELECT *, CASE WHEN category IN ('actor', 'actress', 'director') THEN 0 ELSE 1 END AS priority
    FROM clean_credits SEMI JOIN select_films USING (tconst)
    QUALIFY row_number() OVER (PARTITION BY tconst, nconst ORDER BY priority, ordering NULLS FIRST) = 1
)
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY priority, ordering NULLS FIRST) <= 3
