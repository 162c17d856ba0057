-- uses: clean_titles, clean_episodes, clean_ratings
WITH numbered AS (SELECT * FROM clean_episodes WHERE season_number IS NOT NULL),
runs AS (
    SELECT parent_tconst, max(season_number) AS last_season, count(*) FILTER (n >= 10) AS n_big_seasons
    FROM (SELECT parent_tconst, season_number, count(*) AS n FROM numbered GROUP BY ALL) GROUP BY parent_tconst
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY parent_tconst ORDER BY -average_rating, num_votes DESC, tconst) AS from_top,
           row_number() OVER (PARTITION BY parent_tconst ORDER BY average_rating, num_votes DESC, tconst) AS from_bottom
    FROM numbered JOIN clean_ratings USING (tconst) WHERE num_votes >= 20
)
SELECT runs.parent_tconst, primary_title, start_year, end_year, last_season, n_big_seasons,
       b.tconst AS best_episode, b.season_number AS best_season, b.episode_number AS best_number,
       b.average_rating AS best_rating,
       w.tconst AS worst_episode, w.season_number AS worst_season, w.episode_number AS worst_number,
       w.average_rating AS worst_rating,
       r.average_rating AS series_rating, r.num_votes AS series_votes
FROM runs
JOIN clean_titles s ON s.tconst = runs.parent_tconst AND title_type IN ('tvSeries', 'tvMiniSeries')
JOIN ranked b ON b.parent_tconst = runs.parent_tconst AND b.from_top = 1
JOIN ranked w ON w.parent_tconst = runs.parent_tconst AND w.from_bottom = 1
LEFT JOIN clean_ratings r ON r.tconst = runs.parent_tconst
WHERE n_big_seasons >= 3 AND b.season_number <= 2 AND w.season_number = last_season
