-- uses: duo_lift
SELECT CAST(floor(first_year / 10) * 10 AS INTEGER) AS decade, count(*) AS n_duos, avg(lift) AS avg_lift,
       100 * count(*) FILTER (lift > 0) / count(*) AS pct_better
FROM duo_lift GROUP BY 1 HAVING n_duos >= 30
