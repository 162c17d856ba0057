-- uses: duo_lift, directed_films, acted_films
WITH work AS (
    SELECT 'director' AS side, nconst, tconst, start_year, tenths FROM directed_films WHERE num_votes >= 1000
    UNION ALL SELECT 'actor', nconst, tconst, start_year, tenths FROM acted_films WHERE num_votes >= 1000
),
partners AS (
    SELECT director, actor, first_year, duo_avg, 'director' AS side, director AS nconst, actor AS partner FROM duo_lift
    UNION ALL SELECT director, actor, first_year, duo_avg, 'actor', actor, director FROM duo_lift
),
films AS (
    SELECT director, actor, own.side, first_year, duo_avg, own.tenths, own.start_year < first_year AS is_before,
           own.start_year > first_year AND shared.tconst IS NULL AS is_after
    FROM partners JOIN work own USING (side, nconst)
    LEFT JOIN work shared ON shared.tconst = own.tconst AND shared.nconst = partner AND shared.side <> own.side
)
SELECT *, duo_avg - avg_before AS change_together, avg_after - avg_before AS change_apart
FROM (
    SELECT director, actor, side, first_year, duo_avg,
           count(*) FILTER (is_before) AS n_before, avg(tenths) FILTER (is_before) / 10 AS avg_before,
           count(*) FILTER (is_after) AS n_after, avg(tenths) FILTER (is_after) / 10 AS avg_after
    FROM films GROUP BY ALL
)
