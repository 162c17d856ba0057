-- uses: stratum_duos
SELECT split, stratum, count(*) AS n_duos, avg(effect) AS mean_effect,
       list_sort(list(effect))[(count(*) + 1) // 2] AS median_effect,
       count(*) FILTER (effect > 0) / count(*) AS share_positive, avg(n_films) AS avg_joint_films
FROM stratum_duos
GROUP BY split, stratum
