-- uses: top_genres_per_year
SELECT start_year, max(vote_share_pct) FILTER (genre_rank = 1) AS share_rank_1,
       max(vote_share_pct) FILTER (genre_rank = 2) AS share_rank_2,
       max(vote_share_pct) FILTER (genre_rank = 3) AS share_rank_3, sum(vote_share_pct) AS top3_share
FROM top_genres_per_year GROUP BY start_year
