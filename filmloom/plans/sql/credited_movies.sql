-- uses: clean_titles, clean_ratings, clean_credits
SELECT DISTINCT tconst, nconst, category = 'director' AS directs,
       CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade, genres,
       CAST(round(average_rating * 10) AS BIGINT) AS tenths
FROM clean_titles JOIN clean_ratings USING (tconst) JOIN clean_credits USING (tconst)
WHERE title_type = 'movie' AND start_year IS NOT NULL AND num_votes >= 1000
    AND category IN ('director', 'actor', 'actress')
