-- uses: genre_popularity
SELECT start_year, genre_rank, genre, total_votes, n_movies,
       weighted / nullif(10 * total_votes, 0) AS avg_rating, 100 * total_votes / year_votes AS vote_share_pct
FROM genre_popularity
