-- uses: duo_lift
SELECT count(*) AS n_duos, count(DISTINCT director) AS n_directors, count(DISTINCT actor) AS n_actors,
       avg(lift) AS mean_lift,
       mean_lift - 1.96 * stddev_samp(lift) / sqrt(n_duos) AS ci_low,
       mean_lift + 1.96 * stddev_samp(lift) / sqrt(n_duos) AS ci_high,
       count(*) FILTER (lift > 0) AS n_better, count(*) FILTER (lift < 0) AS n_worse,
       count(*) FILTER (lift = 0) AS n_zero,
       (n_better - (n_better + n_worse) / 2) / sqrt(nullif(n_better + n_worse, 0) / 4) AS sign_z
FROM duo_lift
