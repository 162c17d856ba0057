-- uses: stream_entity_matches, edit_windows
SELECT hour_start, coalesce(n_matches, 0) AS n_matches, coalesce(n_windows, 0) AS n_windows,
       CAST(coalesce(window_matches, 0) AS BIGINT) AS window_matches, coalesce(n_flagged, 0) AS n_flagged
FROM (SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n_matches FROM stream_entity_matches GROUP BY 1)
FULL JOIN (
    SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS n_windows, sum(matches) AS window_matches,
           count(*) FILTER (matches >= 3) AS n_flagged
    FROM edit_windows WHERE is_closed GROUP BY 1
) USING (hour_start)
