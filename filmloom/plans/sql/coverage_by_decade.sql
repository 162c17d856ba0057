-- uses: enrich_films, enrich_people
SELECT start_year // 10 * 10 AS decade, count(DISTINCT tconst) AS n_films,
       count(DISTINCT tconst) FILTER (synopsis IS NOT NULL) AS with_synopsis, count(DISTINCT nconst) AS n_people,
       count(DISTINCT nconst) FILTER (biography IS NOT NULL) AS with_biography
FROM enrich_films LEFT JOIN enrich_people USING (tconst) GROUP BY 1
