-- uses: audit_rows_removed, audit_values_nulled, runtime_outlier_bounds, runtime_outlier_totals, shortest_outliers
-- uses: genre_rank_shares, top_vs_rest_by_decade, one_hit_histogram, series_decline_summary
-- uses: actors_by_language_count, top_language_pairs, early_peak_histogram, talent_profile_summary
-- uses: enrichment_scope, coverage_by_decade, coverage_by_genre, coverage_by_role, text_length_stats
-- uses: duo_lift_by_baseline, duo_lift_histogram, duo_cohorts, duo_extremes, directors_with_most_duos
SELECT 'audit_rows_removed' AS result_name, count(*) AS n_rows FROM audit_rows_removed
UNION ALL SELECT 'audit_values_nulled', count(*) FROM audit_values_nulled
UNION ALL SELECT 'runtime_outlier_bounds', count(*) FROM runtime_outlier_bounds
UNION ALL SELECT 'runtime_outlier_totals', count(*) FROM runtime_outlier_totals
UNION ALL SELECT 'shortest_outliers', count(*) FROM shortest_outliers
UNION ALL SELECT 'genre_rank_shares', count(*) FROM genre_rank_shares
UNION ALL SELECT 'top_vs_rest_by_decade', count(*) FROM top_vs_rest_by_decade
UNION ALL SELECT 'one_hit_histogram', count(*) FROM one_hit_histogram
UNION ALL SELECT 'series_decline_summary', count(*) FROM series_decline_summary
UNION ALL SELECT 'actors_by_language_count', count(*) FROM actors_by_language_count
UNION ALL SELECT 'top_language_pairs', count(*) FROM top_language_pairs
UNION ALL SELECT 'early_peak_histogram', count(*) FROM early_peak_histogram
UNION ALL SELECT 'talent_profile_summary', count(*) FROM talent_profile_summary
UNION ALL SELECT 'enrichment_scope', count(*) FROM enrichment_scope
UNION ALL SELECT 'coverage_by_decade', count(*) FROM coverage_by_decade
UNION ALL SELECT 'coverage_by_genre', count(*) FROM coverage_by_genre
UNION ALL SELECT 'coverage_by_role', count(*) FROM coverage_by_role
UNION ALL SELECT 'text_length_stats', count(*) FROM text_length_stats
UNION ALL SELECT 'duo_lift_by_baseline', count(*) FROM duo_lift_by_baseline
UNION ALL SELECT 'duo_lift_histogram', count(*) FROM duo_lift_histogram
UNION ALL SELECT 'duo_cohorts', count(*) FROM duo_cohorts
UNION ALL SELECT 'duo_extremes', count(*) FROM duo_extremes
UNION ALL SELECT 'directors_with_most_duos', count(*) FROM directors_with_most_duos
