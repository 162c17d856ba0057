SELECT DISTINCT tconst,
       CASE WHEN trim(title_type, ' ') <> '' THEN title_type END AS title_type,
       CASE WHEN trim(primary_title, ' ') <> '' THEN primary_title END AS primary_title,
       CASE WHEN trim(original_title, ' ') <> '' THEN original_title END AS original_title,
       is_adult, start_year,
       CASE WHEN start_year IS NULL OR end_year >= start_year THEN end_year END AS end_year,
       CASE WHEN runtime_minutes BETWEEN 1 AND 1000 THEN runtime_minutes END AS runtime_minutes,
       CASE WHEN trim(genres, ' ') <> '' THEN genres END AS genres
FROM title_basics
