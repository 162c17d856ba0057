-- uses: feature_films
SELECT *, unnest(string_split(genres, ',')) AS genre FROM feature_films
