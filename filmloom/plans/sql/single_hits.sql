-- uses: directed_films
SELECT min_votes, nconst, max(primary_title) FILTER (tenths >= 80) AS hit_title,
       max(start_year) FILTER (tenths >= 80) AS hit_year, max(average_rating) AS hit_rating,
       max(num_votes) FILTER (tenths >= 80) AS hit_votes, count(*) - 1 AS n_others,
       sum(tenths) FILTER (tenths < 80) / (10 * n_others) AS others_avg_rating
FROM directed_films JOIN (VALUES (100), (1000)) AS t(min_votes) ON num_votes >= min_votes
GROUP BY min_votes, nconst
HAVING count(*) FILTER (tenths >= 80) = 1 AND count(*) >= 3 AND sum(tenths - 60) FILTER (tenths < 80) <= 0
