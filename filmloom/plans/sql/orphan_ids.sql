WITH title_ids(table_name, column_name, id) AS (
    SELECT 'title_akas', 'title_id', title_id FROM title_akas
    UNION SELECT 'title_crew', 'tconst', tconst FROM title_crew
    UNION SELECT 'title_episode', 'tconst', tconst FROM title_episode
    UNION SELECT 'title_episode', 'parent_tconst', parent_tconst FROM title_episode
    UNION SELECT 'title_principals', 'tconst', tconst FROM title_principals
    UNION SELECT 'title_ratings', 'tconst', tconst FROM title_ratings
    UNION SELECT 'name_basics', 'known_for_titles', id
    FROM (SELECT unnest(string_split(known_for_titles, ',')) AS id FROM name_basics) WHERE trim(id, ' ') <> ''
),
person_ids(table_name, column_name, id) AS (
    SELECT 'title_principals', 'nconst', nconst FROM title_principals
    UNION SELECT 'title_crew', 'directors', id
    FROM (SELECT unnest(string_split(directors, ',')) AS id FROM title_crew) WHERE trim(id, ' ') <> ''
    UNION SELECT 'title_crew', 'writers', id
    FROM (SELECT unnest(string_split(writers, ',')) AS id FROM title_crew) WHERE trim(id, ' ') <> ''
)
SELECT table_name, column_name, 'title_basics' AS parent_table, id AS orphan_id
FROM title_ids ANTI JOIN title_basics ON id = tconst WHERE id IS NOT NULL
UNION ALL
SELECT table_name, column_name, 'name_basics', id
FROM person_ids ANTI JOIN name_basics ON id = nconst WHERE id IS NOT NULL
