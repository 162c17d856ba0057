-- uses: role_contrasts
SELECT talents, count(*) AS n_people, count(rating_gain) AS people_with_both,
       avg(avg_rating_multi) AS mean_rating_multi,
       avg(avg_rating_single) AS mean_rating_single, avg(rating_gain) AS mean_rating_gain,
       100 * count(*) FILTER (rating_gain > 0) / nullif(people_with_both, 0) AS pct_better_when_multi
FROM role_contrasts GROUP BY talents
