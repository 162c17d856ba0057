-- uses: enrich_people
SELECT category, count(DISTINCT nconst) AS n_people,
       count(DISTINCT nconst) FILTER (biography IS NOT NULL) AS with_biography
FROM enrich_people WHERE category IS NOT NULL GROUP BY category
