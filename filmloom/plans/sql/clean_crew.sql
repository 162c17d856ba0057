SELECT DISTINCT tconst,
       CASE WHEN trim(directors, ' ') <> '' THEN directors END AS directors,
       CASE WHEN trim(writers, ' ') <> '' THEN writers END AS writers
FROM title_crew
WHERE tconst IN (SELECT tconst FROM title_basics)
