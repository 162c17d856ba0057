-- uses: edit_windows
SELECT 'events_in_topic' AS metric, count(*) AS metric_value FROM published_changes
UNION ALL SELECT 'matched_events', count(*) FROM matched_edits
UNION ALL SELECT 'distinct_matched_pages', count(DISTINCT title) FROM matched_edits
UNION ALL SELECT 'matched_title_pages', count(*) FROM matched_edits WHERE kind = 'title'
UNION ALL SELECT 'matched_person_pages', count(*) FROM matched_edits WHERE kind = 'person'
UNION ALL SELECT 'first_matched_event', min(epoch_seconds) FROM matched_edits
UNION ALL SELECT 'last_matched_event', max(epoch_seconds) FROM matched_edits
UNION ALL SELECT 'windows_written', count(*) FROM edit_windows WHERE is_closed
UNION ALL SELECT 'windows_flagged', count(*) FROM edit_windows WHERE is_closed AND matches >= 3
