-- uses: duo_lift
SELECT 100 * avg(CAST(duo_avg > director_other_avg AND duo_avg > actor_other_avg AS INTEGER)) AS pct_above_both,
       100 * avg(CAST(duo_avg < director_other_avg AND duo_avg < actor_other_avg AS INTEGER)) AS pct_below_both,
       100 * avg(CAST(lift >= 1 AS INTEGER)) AS pct_lift_1_or_more,
       CASE WHEN count(DISTINCT lift) > 1
           AND count(DISTINCT n_films) > 1 THEN corr(lift, n_films) END AS corr_lift_films,
       CASE WHEN count(DISTINCT lift) > 1
           AND count(DISTINCT baseline) > 1 THEN corr(lift, baseline) END AS corr_lift_baseline
FROM duo_lift
