-- uses: runtime_outliers
SELECT genre, direction, count(*) FILTER (z_outlier) AS z_outliers, count(*) FILTER (iqr_outlier) AS iqr_outliers,
       count(*) FILTER (z_outlier AND iqr_outlier) AS both_rules
FROM runtime_outliers GROUP BY ALL
