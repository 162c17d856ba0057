-- uses: feature_films, clean_ratings
SELECT *, CAST(round(average_rating * 10) AS BIGINT) AS tenths
FROM feature_films JOIN clean_ratings USING (tconst)
WHERE num_votes >= 0
