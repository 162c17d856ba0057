-- uses: genre_films
SELECT genre, count(*) AS n_movies, avg(runtime_minutes) AS mean_runtime, stddev_samp(runtime_minutes) AS std_runtime,
       min(runtime_minutes) FILTER (reached >= 0.25) AS q1,
       min(runtime_minutes) FILTER (reached >= 0.5) AS median_runtime,
       min(runtime_minutes) FILTER (reached >= 0.75) AS q3
FROM (SELECT *, cume_dist() OVER (PARTITION BY genre ORDER BY runtime_minutes) AS reached FROM genre_films)
GROUP BY genre
