-- uses: multilingual_actors
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, languages) AS INTEGER) AS place, languages, count(*) AS n_people
FROM multilingual_actors WHERE n_languages = 2 GROUP BY languages
QUALIFY place <= 10
