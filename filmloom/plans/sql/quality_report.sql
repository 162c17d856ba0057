-- uses: catalog_links, orphan_ids
SELECT table_name, 'orphan' AS check_kind, column_name AS subject, count(orphan_id) AS n_issues
FROM catalog_links LEFT JOIN orphan_ids USING (table_name, column_name) GROUP BY ALL
UNION ALL SELECT 'title_basics', 'duplicate', 'key', count(*) - count(DISTINCT tconst) FROM title_basics
UNION ALL SELECT 'name_basics', 'duplicate', 'key', count(*) - count(DISTINCT nconst) FROM name_basics
UNION ALL SELECT 'title_ratings', 'duplicate', 'key', count(*) - count(DISTINCT tconst) FROM title_ratings
UNION ALL SELECT 'title_crew', 'duplicate', 'key', count(*) - count(DISTINCT tconst) FROM title_crew
UNION ALL SELECT 'title_episode', 'duplicate', 'key', count(*) - count(DISTINCT tconst) FROM title_episode
UNION ALL SELECT 'title_principals', 'duplicate', 'key', count(*) - count(DISTINCT (tconst, ordering))
    FROM title_principals
UNION ALL SELECT 'title_akas', 'duplicate', 'key', count(*) - count(DISTINCT (title_id, ordering)) FROM title_akas
UNION ALL SELECT 'title_basics', 'rule', 'end_year', count(*) FROM title_basics WHERE end_year < start_year
UNION ALL SELECT 'title_basics', 'rule', 'runtime_minutes', count(*) FROM title_basics
    WHERE runtime_minutes < 1 OR runtime_minutes > 1000
UNION ALL SELECT 'title_basics', 'rule', 'start_year', count(*) FROM title_basics WHERE start_year > 2026
UNION ALL SELECT 'name_basics', 'rule', 'death_year', count(*) FROM name_basics WHERE death_year < birth_year
UNION ALL SELECT 'title_ratings', 'rule', 'average_rating', count(*) FROM title_ratings
    WHERE average_rating < 1 OR average_rating > 10
UNION ALL SELECT 'title_principals', 'rule', 'ordering', count(*) FROM title_principals WHERE ordering IS NULL
