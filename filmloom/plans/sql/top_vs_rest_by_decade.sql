-- uses: top_genres_vs_rest
SELECT start_year // 10 * 10 AS decade,
       avg(avg_rating) FILTER (genre_group = 'top3') AS avg_rating_top3,
       avg(avg_rating) FILTER (genre_group = 'rest') AS avg_rating_rest,
       avg(vote_share_pct) FILTER (genre_group = 'top3') AS vote_share_pct_top3,
       avg(vote_share_pct) FILTER (genre_group = 'rest') AS vote_share_pct_rest,
       avg(votes_per_movie) FILTER (genre_group = 'top3') AS votes_per_movie_top3,
       avg(votes_per_movie) FILTER (genre_group = 'rest') AS votes_per_movie_rest
FROM top_genres_vs_rest GROUP BY 1
