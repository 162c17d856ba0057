-- uses: yearly_genre_films
SELECT start_year, genre, count(*) AS n_movies, CAST(sum(num_votes) AS BIGINT) AS total_votes,
       sum(tenths * num_votes) AS weighted,
       CAST(row_number() OVER (PARTITION BY start_year ORDER BY sum(num_votes) DESC, genre) AS INTEGER) AS genre_rank,
       nullif(sum(sum(num_votes)) OVER (PARTITION BY start_year), 0) AS year_votes
FROM yearly_genre_films GROUP BY start_year, genre
