-- uses: select_people
SELECT 'genres' AS item, count(DISTINCT genre) AS n FROM select_films
UNION ALL SELECT 'genre-year groups', count(*) FROM select_films WHERE film_rank = 1
UNION ALL SELECT 'groups with fewer than 10 films', count(*) FILTER (film_rank = 1) - count(*) FILTER (film_rank = 10)
    FROM select_films
UNION ALL SELECT 'film x genre rows', count(*) FROM select_films
UNION ALL SELECT 'distinct films', count(DISTINCT tconst) FROM select_films
UNION ALL SELECT 'film x person rows', count(*) FROM select_people
UNION ALL SELECT 'distinct people', count(DISTINCT nconst) FROM select_people
UNION ALL SELECT 'films with fewer than 3 principals', count(DISTINCT tconst) FROM select_films
WHERE tconst NOT IN (SELECT tconst FROM select_people GROUP BY tconst HAVING count(*) = 3)
