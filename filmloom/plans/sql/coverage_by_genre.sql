-- uses: enrich_films
SELECT genre, count(synopsis) AS n_ok, count(*) FILTER (note = 'no English Wikipedia article') AS n_no_article,
       count(*) FILTER (note = 'article found but no Plot section') AS n_no_plot,
       count(*) FILTER (note = 'not looked up yet') AS n_not_looked_up
FROM enrich_films GROUP BY genre
