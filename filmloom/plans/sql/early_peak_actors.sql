-- uses: acted_films, clean_people
WITH parts AS (
    SELECT *, min(start_year) OVER career AS first_year, max(start_year) OVER career AS last_year,
           2 * start_year <= first_year + last_year AS early,
           row_number() OVER (PARTITION BY nconst ORDER BY tenths DESC, start_year, tconst) = 1 AS best
    FROM acted_films WHERE num_votes >= 100
    WINDOW career AS (PARTITION BY nconst)
),
careers AS (
    SELECT nconst, first_year, last_year, count(*) AS n_movies, bool_or(best AND early) AS best_is_early,
           max(primary_title) FILTER (best) AS best_movie, max(start_year) FILTER (best) AS best_year,
           max(average_rating) AS best_rating, sum(tenths) FILTER (early) AS e_sum, count(*) FILTER (early) AS e_n,
           sum(tenths) FILTER (NOT early) AS l_sum, count(*) FILTER (NOT early) AS l_n
    FROM parts GROUP BY ALL
)
SELECT nconst, primary_name, n_movies, first_year, last_year, last_year - first_year AS span_years,
       best_movie, best_year, best_rating, e_sum / (10 * e_n) AS early_avg, l_sum / (10 * l_n) AS late_avg,
       (e_sum * l_n - l_sum * e_n) / (10 * e_n * l_n) AS rating_drop
FROM careers JOIN clean_people USING (nconst)
WHERE n_movies >= 15 AND span_years >= 20 AND best_is_early AND e_sum * l_n > l_sum * e_n
