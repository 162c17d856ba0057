-- uses: multilingual_actors
SELECT n_languages, count(*) AS n_people, count(*) FILTER (',' || languages || ',' LIKE '%,en,%') AS n_with_english,
       100 * n_with_english / n_people AS pct_with_english
FROM multilingual_actors GROUP BY n_languages
