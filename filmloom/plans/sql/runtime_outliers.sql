-- uses: runtime_outlier_bounds
SELECT genre, tconst, primary_title, start_year, runtime_minutes, mean_runtime AS genre_mean, std_runtime AS genre_std,
       median_runtime AS genre_median, (runtime_minutes - mean_runtime) / std_runtime AS z_score,
       CASE WHEN runtime_minutes > median_runtime THEN 'longer' ELSE 'shorter' END AS direction,
       round(abs(z_score), 12) > 3 AS z_outlier, runtime_minutes < iqr_low OR runtime_minutes > iqr_high AS iqr_outlier
FROM genre_films JOIN runtime_outlier_bounds USING (genre)
WHERE std_runtime > 0 AND (z_outlier OR iqr_outlier)
