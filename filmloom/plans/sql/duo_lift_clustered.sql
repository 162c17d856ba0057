-- uses: duo_lift
WITH centred AS (SELECT *, avg(lift) OVER () AS overall, count(*) OVER () AS n FROM duo_lift),
clusters AS (
    SELECT 'director' AS clustered_by, max(overall) AS overall, max(n) AS n, sum(lift - overall) AS residual
    FROM centred GROUP BY director
    UNION ALL SELECT 'actor', max(overall), max(n), sum(lift - overall) FROM centred GROUP BY actor
)
SELECT clustered_by, count(*) AS n_clusters, max(overall) AS mean_lift,
       sqrt(n_clusters / nullif(n_clusters - 1, 0) * sum(residual * residual)) / max(n) AS std_error,
       mean_lift - 1.96 * std_error AS ci_low, mean_lift + 1.96 * std_error AS ci_high
FROM clusters
GROUP BY clustered_by
