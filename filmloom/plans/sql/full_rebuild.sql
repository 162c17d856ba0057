-- uses: film_language_claims, top_entities, collect_article_texts, entity_dictionary, duo_lift
-- uses: duo_effect_by_decade, duo_effect_by_genre
SELECT * FROM (
    SELECT 'quality_report', 1, 23
    UNION ALL SELECT 'clean_catalog', 2, 7
    UNION ALL SELECT 'language_table', 3, count(DISTINCT (tconst, language_code)) FROM film_language_claims
    UNION ALL SELECT 'run_all_questions', 4, 17
    UNION ALL SELECT 'link_entities_by_name', 5, count(*) FROM top_entities
    UNION ALL SELECT 'select_films', 6, count(*) FROM select_films
    UNION ALL SELECT 'select_people', 7, count(*) FROM select_people
    UNION ALL SELECT 'collect_article_texts', 8, count(*) FROM collect_article_texts
    UNION ALL SELECT 'enrich_films', 9, count(*) FROM select_films
    UNION ALL SELECT 'enrich_people', 10, count(*) FROM select_people
    UNION ALL SELECT 'entity_dictionary', 11, count(*) FROM entity_dictionary
    UNION ALL SELECT 'duo_lift', 12, count(*) FROM duo_lift
    UNION ALL SELECT 'duo_effect_by_decade', 13, count(*) FROM duo_effect_by_decade
    UNION ALL SELECT 'duo_effect_by_genre', 14, count(*) FROM duo_effect_by_genre
    UNION ALL SELECT 'report_figures', 15, 40
) AS t(stage, stage_no, n_rows)
