SELECT DISTINCT tconst, ordering, nconst,
       CASE WHEN trim(category, ' ') <> '' THEN category END AS category,
       CASE WHEN trim(job, ' ') <> '' THEN job END AS job,
       CASE WHEN trim(characters, ' ') <> '' THEN characters END AS characters
FROM title_principals
WHERE tconst IN (SELECT tconst FROM title_basics) AND nconst IN (SELECT nconst FROM name_basics)
