-- uses: clean_titles, clean_ratings
WITH settings AS (FROM (VALUES (0), (40), (80)) AS limits(min_runtime), (VALUES (1), (3), (5)) AS sizes(n_leaders)),
films AS (
    SELECT min_runtime, n_leaders, tconst, start_year, num_votes, CAST(round(average_rating * 10) AS BIGINT) AS tenths,
           unnest(string_split(genres, ',')) AS genre
    FROM clean_titles JOIN clean_ratings USING (tconst) JOIN settings ON runtime_minutes > min_runtime
    WHERE title_type = 'movie' AND is_adult IS NOT TRUE AND start_year BETWEEN 1980 AND 2025 AND num_votes >= 0
),
ranked AS (
    SELECT min_runtime, n_leaders, start_year, genre, sum(num_votes) AS votes, sum(num_votes * tenths) AS weighted,
           row_number() OVER (
               PARTITION BY min_runtime, n_leaders, start_year ORDER BY sum(num_votes) DESC, genre
           ) <= n_leaders AS leads
    FROM films GROUP BY min_runtime, n_leaders, start_year, genre
),
yearly AS (
    SELECT min_runtime, n_leaders, start_year, string_agg(genre, ',' ORDER BY genre) FILTER (leads) AS leaders,
           100 * sum(votes) FILTER (leads) / nullif(sum(votes), 0) AS vote_share,
           sum(weighted) FILTER (leads) * sum(votes) FILTER (NOT leads)
               > sum(weighted) FILTER (NOT leads) * sum(votes) FILTER (leads) AS higher
    FROM ranked GROUP BY ALL
)
SELECT min_runtime, n_leaders, coalesce(max(n_films), 0) AS n_films, count(start_year) AS n_years,
       count(*) FILTER (leaders = usual) AS years_same_leaders, avg(vote_share) AS mean_vote_share_pct,
       count(*) FILTER (higher) AS years_rating_higher
FROM settings
LEFT JOIN (SELECT min_runtime, count(DISTINCT tconst) AS n_films FROM films GROUP BY 1) USING (min_runtime)
LEFT JOIN yearly USING (min_runtime, n_leaders)
LEFT JOIN (SELECT n_leaders, start_year, leaders AS usual FROM yearly WHERE min_runtime = 40)
    USING (n_leaders, start_year)
GROUP BY min_runtime, n_leaders
