-- uses: rated_films, clean_credits
SELECT * FROM rated_films
JOIN (SELECT DISTINCT tconst, nconst FROM clean_credits WHERE category IN ('actor', 'actress')) USING (tconst)
