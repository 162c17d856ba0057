-- uses: clean_titles, clean_episodes, clean_ratings
SELECT parent_tconst, primary_title, start_year, end_year, first_season, last_season, n AS n_rated,
       sum_y / (10 * n) AS avg_rating,
       (n * sum_xy - sum_x * sum_y) / (10 * (n * sum_xx - sum_x * sum_x)) AS change_per_season
FROM (
    SELECT parent_tconst, min(x) AS first_season, max(x) AS last_season, count(*) AS n,
           sum(x) AS sum_x, sum(y) AS sum_y, sum(x * y) AS sum_xy, sum(CAST(x AS BIGINT) * x) AS sum_xx
    FROM (
        SELECT parent_tconst, season_number AS x, CAST(round(average_rating * 10) AS BIGINT) AS y
        FROM clean_episodes JOIN clean_ratings USING (tconst)
        WHERE season_number IS NOT NULL AND num_votes >= 20
    )
    GROUP BY parent_tconst
)
JOIN clean_titles ON tconst = parent_tconst AND title_type IN ('tvSeries', 'tvMiniSeries')
WHERE last_season >= first_season + 2
