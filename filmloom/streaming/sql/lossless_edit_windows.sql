-- uses: window_contributions
SELECT window_start, window_end, count(*) AS matches, list(DISTINCT title) AS pages FROM window_contributions
GROUP BY ALL
