-- uses: window_contributions
-- The exact counts and all pages of each window, from the matches that came in time.
SELECT window_start, window_end, is_tumbling, is_closed, count(*) AS matches, list(DISTINCT title) AS pages
FROM window_contributions WHERE in_time GROUP BY ALL
