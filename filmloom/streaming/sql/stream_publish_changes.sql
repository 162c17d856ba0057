-- uses: published_changes
SELECT * EXCLUDE (received_second, delivery) FROM published_changes
