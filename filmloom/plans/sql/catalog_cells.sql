-- Every cell of the raw catalogue as text.
SELECT 'title_basics' AS table_name, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM title_basics) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'name_basics' AS table_name, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM name_basics) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'title_ratings' AS table_name, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM title_ratings) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'title_crew' AS table_name, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM title_crew) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'title_episode' AS table_name, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM title_episode) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'title_principals' AS table_name, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM title_principals) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'title_akas' AS table_name, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM title_akas) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
