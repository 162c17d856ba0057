-- uses: directed_films, acted_films, clean_people
WITH d AS (SELECT * FROM directed_films WHERE num_votes >= 1000),
a AS (SELECT * FROM acted_films WHERE num_votes >= 1000),
joint AS (
    SELECT d.nconst AS director, a.nconst AS actor, count(*) AS n_films, sum(d.tenths) AS j_sum,
           min(d.start_year) AS first_year, max(d.start_year) AS last_year
    FROM d JOIN a USING (tconst) WHERE d.nconst <> a.nconst GROUP BY ALL HAVING n_films >= 3
),
apart AS (
    SELECT joint.*, d_all.n - n_films AS d_n, d_all.total - j_sum AS d_sum, a_all.n - n_films AS a_n,
           a_all.total - j_sum AS a_sum
    FROM joint
    JOIN (SELECT nconst, count(*) AS n, sum(tenths) AS total FROM d GROUP BY 1) d_all ON d_all.nconst = director
    JOIN (SELECT nconst, count(*) AS n, sum(tenths) AS total FROM a GROUP BY 1) a_all ON a_all.nconst = actor
)
SELECT director, actor, dn.primary_name AS director_name, an.primary_name AS actor_name, n_films, first_year, last_year,
       j_sum / (10 * n_films) AS duo_avg, d_sum / (10 * d_n) AS director_other_avg,
       a_sum / (10 * a_n) AS actor_other_avg,
       (d_sum * a_n + a_sum * d_n) / (20 * d_n * a_n) AS baseline,
       (2 * j_sum * d_n * a_n - n_films * (d_sum * a_n + a_sum * d_n)) / (20 * n_films * d_n * a_n) AS lift
FROM apart LEFT JOIN clean_people dn ON dn.nconst = director LEFT JOIN clean_people an ON an.nconst = actor
WHERE d_n >= 2 AND a_n >= 2
