-- uses: window_contributions
SELECT kind, entity_id, window_start, window_end, entity_name, count(*) AS matches
FROM window_contributions WHERE in_time AND is_closed GROUP BY ALL HAVING matches >= 3
