-- uses: series_decline
SELECT count(*) AS n_series, count(*) FILTER (best_season = 1) AS best_in_season_1,
       count(*) FILTER (best_season = 2) AS best_in_season_2, median(best_rating) AS median_best,
       median(worst_rating) AS median_worst, median(best_rating - worst_rating) AS median_gap,
       count(*) - count(end_year) AS no_end_year
FROM series_decline
