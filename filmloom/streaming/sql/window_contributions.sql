-- uses: matched_edits
-- Each match in each of its six sliding windows: whether it came in time, and whether the window closes at all.
SELECT title, kind, entity_id, entity_name, delivery, make_timestamp(first_second * 1000000) AS window_start,
       window_start + INTERVAL 30 MINUTE AS window_end, first_second % 1800 = 0 AS is_tumbling,
       coalesce(first_second + 1800 > latest_before - 600, true) AS in_time,
       first_second + 1800 <= latest - 600 AS is_closed
FROM (
    SELECT *, epoch_seconds // 300 * 300 - 300 * unnest([0, 1, 2, 3, 4, 5]) AS first_second
    FROM (
        SELECT *, max(epoch_seconds) OVER () AS latest,
               max(epoch_seconds) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS latest_before
        FROM matched_edits
    )
)
