-- uses: clean_titles, clean_people, clean_ratings, clean_crew, clean_episodes, clean_credits, clean_alternative_titles
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CAST(rows_after * len(filled) - list_sum(filled) AS BIGINT) AS null_cells
FROM (
    SELECT 'title_basics', (SELECT count(*) FROM title_basics), n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM clean_titles)
    UNION ALL SELECT 'name_basics', (SELECT count(*) FROM name_basics), n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM clean_people)
    UNION ALL SELECT 'title_ratings', (SELECT count(*) FROM title_ratings), n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM clean_ratings)
    UNION ALL SELECT 'title_crew', (SELECT count(*) FROM title_crew), n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM clean_crew)
    UNION ALL SELECT 'title_episode', (SELECT count(*) FROM title_episode), n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM clean_episodes)
    UNION ALL SELECT 'title_principals', (SELECT count(*) FROM title_principals), n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM clean_credits)
    UNION ALL SELECT 'title_akas', (SELECT count(*) FROM title_akas), n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM clean_alternative_titles)
) AS t(table_name, rows_before, rows_after, filled)
