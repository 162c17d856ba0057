-- uses: clean_titles, clean_people
SELECT *, values_before - values_after AS values_set_to_null
FROM (
    SELECT 'title_basics', 'runtime_minutes', (SELECT count(runtime_minutes) FROM title_basics), count(runtime_minutes)
    FROM clean_titles
    UNION ALL SELECT 'title_basics', 'end_year', (SELECT count(end_year) FROM title_basics), count(end_year)
        FROM clean_titles
    UNION ALL SELECT 'name_basics', 'death_year', (SELECT count(death_year) FROM name_basics), count(death_year)
        FROM clean_people
) AS t(table_name, column_name, values_before, values_after)
