-- uses: clean_titles, clean_people, clean_ratings, clean_crew, clean_episodes, clean_credits, clean_alternative_titles
-- uses: dump_cells
-- A row is reduced to its key and its number of nulls.
WITH kept(table_name, id, ordering, cells) AS (
    SELECT 'title_basics', tconst, NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_titles
    UNION ALL SELECT 'name_basics', nconst, NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_people
    UNION ALL SELECT 'title_ratings', tconst, NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_ratings
    UNION ALL SELECT 'title_crew', tconst, NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_crew
    UNION ALL SELECT 'title_episode', tconst, NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_episodes
    UNION ALL SELECT 'title_principals', tconst, ordering, [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_credits
    UNION ALL SELECT 'title_akas', title_id, ordering, [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_alternative_titles
),
delivered AS (
    SELECT line_id, table_name, max(filled) FILTER (cell_no = 1) AS id, map(list(column_name), list(filled)) AS texts,
           map(list(column_name), list(number)) AS numbers, count(*) - count(filled) - count(number) AS n_empty
    FROM (SELECT *, CASE WHEN data_type = 'string' AND trim(cell, ' ') <> '' THEN cell END AS filled FROM dump_cells)
    JOIN catalog_columns USING (table_name, column_name)
    GROUP BY ALL
),
ids AS (SELECT table_name, id FROM kept UNION SELECT table_name, id FROM delivered),
titles AS (SELECT id FROM ids WHERE table_name = 'title_basics'),
accepted AS (
    SELECT line_id, table_name, id, numbers['ordering'] AS ordering,
           n_empty + len(list_filter([
               numbers['runtime_minutes'] NOT BETWEEN 1 AND 1000, numbers['end_year'] < numbers['start_year'],
               numbers['death_year'] < numbers['birth_year']], lambda cleared: cleared)) AS n_null
    FROM delivered
    WHERE id IS NOT NULL AND (table_name = 'name_basics' OR id IN (FROM titles))
        AND (table_name <> 'title_ratings' OR numbers['average_rating'] BETWEEN 1 AND 10)
        AND (table_name <> 'title_episode' OR texts['parent_tconst'] IN (FROM titles))
        AND (table_name <> 'title_principals'
            OR texts['nconst'] IN (SELECT id FROM ids WHERE table_name = 'name_basics'))
),
merged AS (
    FROM (FROM accepted UNION ALL SELECT NULL, table_name, id, ordering, len(cells) - list_count(cells) FROM kept)
    QUALIFY row_number() OVER (PARTITION BY table_name, id, ordering ORDER BY line_id DESC NULLS LAST) = 1
)
SELECT name AS table_name,
       (SELECT count(*) FROM kept k WHERE k.table_name = name) AS rows_before,
       (SELECT count(*) FROM delivered d WHERE d.table_name = name) AS n_delivered,
       (SELECT count(*) FROM delivered d ANTI JOIN accepted USING (line_id) WHERE d.table_name = name) AS n_rejected,
       (SELECT count(line_id) FROM merged m WHERE m.table_name = name) AS n_merged,
       (SELECT count(*) FROM merged m WHERE m.table_name = name) AS rows_after,
       (SELECT CAST(coalesce(sum(n_null), 0) AS BIGINT) FROM merged m WHERE m.table_name = name) AS null_cells
FROM (SELECT DISTINCT table_name AS name FROM catalog_columns)
