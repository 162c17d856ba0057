-- uses: duo_lift
SELECT CASE WHEN b <= edges[1] THEN 'Q1' WHEN b <= edges[2] THEN 'Q2' WHEN b <= edges[3] THEN 'Q3'
       ELSE 'Q4' END AS baseline_quartile,
       count(*) AS n_duos, avg(lift) AS mean_lift
FROM (SELECT lift, baseline - 1e-13 AS b, quantile_cont(baseline, [0.25, 0.5, 0.75]) OVER () AS edges FROM duo_lift)
GROUP BY 1
