-- uses: duo_lift
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, director) AS INTEGER) AS place, director, director_name,
       count(*) AS n_duos
FROM duo_lift GROUP BY director, director_name
QUALIFY place <= 5
