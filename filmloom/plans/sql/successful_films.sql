-- uses: rated_films
SELECT * FROM rated_films WHERE average_rating >= 7 AND num_votes >= 10000
