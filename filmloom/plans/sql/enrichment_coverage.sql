-- uses: enrich_films, enrich_people
SELECT 'film' AS kind, coalesce(note, 'ok') AS status, count(*) AS n FROM enrich_films GROUP BY 2
UNION ALL SELECT 'person', coalesce(note, 'ok'), count(DISTINCT nconst) FROM enrich_people GROUP BY 2
