-- uses: enrich_films
SELECT genre, start_year, primary_title, synopsis[1:300] AS synopsis_start, source_url, note
FROM enrich_films WHERE start_year = 2010 AND film_rank = 1
