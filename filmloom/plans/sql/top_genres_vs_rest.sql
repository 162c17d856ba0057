-- uses: genre_popularity
SELECT start_year, CASE WHEN genre_rank <= 3 THEN 'top3' ELSE 'rest' END AS genre_group, count(*) AS n_genres,
       CAST(sum(n_movies) AS BIGINT) AS n_movies, CAST(sum(total_votes) AS BIGINT) AS total_votes,
       100 * sum(total_votes) / max(year_votes) AS vote_share_pct,
       sum(weighted) / nullif(10 * sum(total_votes), 0) AS avg_rating,
       sum(total_votes) / sum(n_movies) AS votes_per_movie
FROM genre_popularity GROUP BY 1, 2
