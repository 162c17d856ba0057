SELECT DISTINCT title_id, ordering,
       CASE WHEN trim(title, ' ') <> '' THEN title END AS title,
       CASE WHEN trim(region, ' ') <> '' THEN region END AS region,
       CASE WHEN trim(language, ' ') <> '' THEN language END AS language,
       CASE WHEN trim(types, ' ') <> '' THEN types END AS types,
       CASE WHEN trim(attributes, ' ') <> '' THEN attributes END AS attributes,
       is_original_title
FROM title_akas
WHERE title_id IN (SELECT tconst FROM title_basics)
