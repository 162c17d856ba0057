-- uses: runtime_outliers, genre_runtime_stats, runtime_outlier_counts, top_genres_per_year, top_genres_vs_rest
-- uses: top_genre_frequency, top_vs_rest_summary, one_hit_directors, series_decline, multilingual_actors
-- uses: language_coverage, films_per_language, early_peak_actors, multi_role_people, role_combination_ratings
-- uses: talent_profile_summary
SELECT 'runtime_outliers' AS result_name, count(*) AS n_rows FROM runtime_outliers
UNION ALL SELECT 'genre_runtime_stats', count(*) FROM genre_runtime_stats
UNION ALL SELECT 'runtime_outlier_counts', count(*) FROM runtime_outlier_counts
UNION ALL SELECT 'top_genres_per_year', count(*) FROM top_genres_per_year
UNION ALL SELECT 'top_genres_vs_rest', count(*) FROM top_genres_vs_rest
UNION ALL SELECT 'top_genre_frequency', count(*) FROM top_genre_frequency
UNION ALL SELECT 'top_vs_rest_summary', count(*) FROM top_vs_rest_summary
UNION ALL SELECT 'one_hit_directors', count(*) FROM one_hit_directors
UNION ALL SELECT 'series_decline', count(*) FROM series_decline
UNION ALL SELECT 'multilingual_actors', count(*) FROM multilingual_actors
UNION ALL SELECT 'multilingual_actors_3plus', count(*) FROM multilingual_actors WHERE n_languages >= 3
UNION ALL SELECT 'language_coverage', count(*) FROM language_coverage
UNION ALL SELECT 'films_per_language', count(*) FROM films_per_language
UNION ALL SELECT 'early_peak_actors', count(*) FROM early_peak_actors
UNION ALL SELECT 'multi_role_people', count(*) FROM multi_role_people
UNION ALL SELECT 'role_combination_ratings', count(*) FROM role_combination_ratings
UNION ALL SELECT 'talent_profile_summary', count(*) FROM talent_profile_summary
