-- uses: top_genres_vs_rest
SELECT genre_group, avg(vote_share_pct) AS mean_vote_share_pct, avg(avg_rating) AS mean_avg_rating,
       avg(votes_per_movie) AS mean_votes_per_movie, avg(n_movies) AS mean_movies_per_year
FROM top_genres_vs_rest GROUP BY genre_group
