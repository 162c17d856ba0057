-- uses: genre_runtime_stats
SELECT *, mean_runtime - 3 * std_runtime AS z_low, mean_runtime + 3 * std_runtime AS z_high,
       q1 - 3 * (q3 - q1) / 2 AS iqr_low, q3 + 3 * (q3 - q1) / 2 AS iqr_high
FROM genre_runtime_stats
