-- uses: runtime_outliers
SELECT rule_name, count(tconst) AS movie_genre_rows, count(DISTINCT tconst) AS distinct_movies,
       count(*) FILTER (direction = 'longer') AS longer, count(*) FILTER (direction = 'shorter') AS shorter,
       count(DISTINCT tconst) FILTER (direction = 'longer') AS distinct_longer,
       count(DISTINCT tconst) FILTER (direction = 'shorter') AS distinct_shorter
FROM (VALUES ('z-score'), ('IQR'), ('either')) AS t(rule_name)
LEFT JOIN runtime_outliers ON CASE rule_name WHEN 'z-score' THEN z_outlier WHEN 'IQR' THEN iqr_outlier ELSE true END
GROUP BY rule_name
