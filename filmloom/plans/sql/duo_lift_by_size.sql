-- uses: duo_lift
SELECT CASE WHEN n_films = 3 THEN '3' WHEN n_films <= 5 THEN '4-5' ELSE '6+' END AS films_together, count(*) AS n_duos,
       avg(duo_avg) AS avg_duo_rating, avg(baseline) AS avg_baseline, avg(lift) AS avg_lift,
       list_sort(list(lift))[(count(*) + 1) // 2] AS median_lift,
       100 * count(*) FILTER (lift > 0) / count(*) AS pct_duos_better
FROM duo_lift GROUP BY 1
