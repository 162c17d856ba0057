-- uses: rated_films
SELECT *, unnest(string_split(genres, ',')) AS genre FROM rated_films WHERE start_year BETWEEN 1980 AND 2025
