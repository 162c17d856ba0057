-- uses: yearly_genre_films
SELECT start_year, genre,
       CAST(row_number() OVER (PARTITION BY start_year, genre ORDER BY num_votes DESC, tconst) AS INTEGER) AS film_rank,
       tconst, primary_title, average_rating, num_votes
FROM yearly_genre_films
QUALIFY film_rank <= 10
