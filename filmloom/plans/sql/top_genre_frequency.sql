-- uses: top_genres_per_year
SELECT genre, count(*) AS years_in_top3, count(*) FILTER (genre_rank = 1) AS years_ranked_1
FROM top_genres_per_year GROUP BY genre
