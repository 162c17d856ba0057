-- uses: credited_movies
WITH parts AS (
    SELECT *, count(*) OVER own AS n, sum(tenths) OVER own AS total
    FROM (
        SELECT *, 'decade' AS split, CAST(decade AS VARCHAR) AS stratum FROM credited_movies
        UNION ALL SELECT *, 'genre', unnest(string_split(genres, ',')) FROM credited_movies
    )
    WINDOW own AS (PARTITION BY split, stratum, nconst, directs)
),
duos AS (
    SELECT split, stratum, d.nconst AS director, a.nconst AS actor, count(*) AS n_films, sum(d.tenths) AS joint_total,
           max(d.n + a.n) - 2 * n_films AS n_apart, max(d.total + a.total) - 2 * joint_total AS apart_total
    FROM parts d JOIN parts a USING (split, stratum, tconst)
    WHERE d.directs AND NOT a.directs
    GROUP BY split, stratum, d.nconst, a.nconst HAVING n_films >= 2 AND n_apart >= 2
)
SELECT split, stratum, director, actor, n_films, n_apart,
       joint_total / (10 * n_films) AS duo_avg, apart_total / (10 * n_apart) AS apart_avg,
       (joint_total * n_apart - apart_total * n_films) / (10 * n_films * n_apart) AS effect
FROM duos
