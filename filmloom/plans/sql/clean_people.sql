SELECT DISTINCT nconst,
       CASE WHEN trim(primary_name, ' ') <> '' THEN primary_name END AS primary_name,
       birth_year,
       CASE WHEN birth_year IS NULL OR death_year >= birth_year THEN death_year END AS death_year,
       CASE WHEN trim(primary_profession, ' ') <> '' THEN primary_profession END AS primary_profession,
       CASE WHEN trim(known_for_titles, ' ') <> '' THEN known_for_titles END AS known_for_titles
FROM name_basics
