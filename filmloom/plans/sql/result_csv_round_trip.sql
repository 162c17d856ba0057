-- uses: rated_films
SELECT tconst, row_number() OVER (ORDER BY num_votes DESC, tconst) AS row_no,
       primary_title, start_year, runtime_minutes, genres, average_rating, num_votes
FROM rated_films
