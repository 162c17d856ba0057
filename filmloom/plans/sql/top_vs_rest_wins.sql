-- uses: top_genres_vs_rest
SELECT count(*) FILTER (t.avg_rating > r.avg_rating) AS years_rating_higher,
       count(*) FILTER (t.votes_per_movie > r.votes_per_movie) AS years_votes_higher,
       min(t.n_genres + coalesce(r.n_genres, 0)) AS min_genres, max(t.n_genres + coalesce(r.n_genres, 0)) AS max_genres,
       avg(t.n_movies) / 3 AS movies_per_top_genre, sum(r.n_movies) / sum(r.n_genres) AS movies_per_other_genre
FROM top_genres_vs_rest t LEFT JOIN top_genres_vs_rest r ON r.start_year = t.start_year AND r.genre_group = 'rest'
WHERE t.genre_group = 'top3'
