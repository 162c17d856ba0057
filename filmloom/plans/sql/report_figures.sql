-- uses: audit_future_titles, top_vs_rest_wins, one_hit_sensitivity, early_peak_summary, lineage_completeness
-- uses: duo_lift_significance, duo_lift_robustness, runtime_outlier_bounds, multilingual_actors, multi_role_people
SELECT figure, figure_value
FROM (
    SELECT CAST(COLUMNS(a.*) AS DOUBLE) AS 'audit_future_titles.\0',
           CAST(COLUMNS(t.*) AS DOUBLE) AS 'top_vs_rest_wins.\0',
           CAST(COLUMNS(o.*) AS DOUBLE) AS 'one_hit_sensitivity.\0',
           CAST(COLUMNS(e.*) AS DOUBLE) AS 'early_peak_summary.\0',
           CAST(COLUMNS(l.*) AS DOUBLE) AS 'lineage_completeness.\0',
           CAST(COLUMNS(s.*) AS DOUBLE) AS 'duo_lift_significance.\0',
           CAST(COLUMNS(r.*) AS DOUBLE) AS 'duo_lift_robustness.\0'
    FROM audit_future_titles a, top_vs_rest_wins t, one_hit_sensitivity o, early_peak_summary e, lineage_completeness l,
         duo_lift_significance s, duo_lift_robustness r
) UNPIVOT INCLUDE NULLS (figure_value FOR figure IN (*))
UNION ALL SELECT 'genres_z_low_under_40', count(*) FROM runtime_outlier_bounds WHERE z_low < 40
UNION ALL SELECT 'genres_z_low_under_41', count(*) FROM runtime_outlier_bounds WHERE z_low < 41
UNION ALL SELECT 'genres_iqr_low_to_41', count(*) FROM runtime_outlier_bounds WHERE iqr_low <= 41
UNION ALL SELECT 'genres_mean_above_median', count(*) FROM runtime_outlier_bounds WHERE mean_runtime > median_runtime
UNION ALL SELECT 'multilingual_pct_with_english', 100 * avg(CAST(',' || languages || ',' LIKE '%,en,%' AS INTEGER))
    FROM multilingual_actors
UNION ALL SELECT 'people_with_both', count(*) FROM multi_role_people WHERE n_single_role_movies > 0
