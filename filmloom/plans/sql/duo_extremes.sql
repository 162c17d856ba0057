-- uses: duo_lift
SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY direction * lift, director, actor) AS INTEGER) AS place,
       director, actor, director_name, actor_name, n_films, lift
FROM duo_lift, (VALUES ('highest', -1), ('lowest', 1)) AS t(side, direction)
WHERE n_films >= 5
QUALIFY place <= 10
