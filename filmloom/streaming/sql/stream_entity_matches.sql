-- uses: matched_edits
SELECT make_timestamp(epoch_seconds * 1000000) AS event_time, * EXCLUDE (delivery, epoch_seconds) FROM matched_edits
