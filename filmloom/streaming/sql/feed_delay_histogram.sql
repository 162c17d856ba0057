-- uses: published_changes
WITH binned AS (
    SELECT CASE WHEN delay < 60 THEN 1 WHEN delay <= 600 THEN 2 WHEN delay <= 2400 THEN 3 WHEN delay <= 21600 THEN 4
                WHEN delay > 21600 THEN 5 ELSE 6 END AS found_in
    FROM (SELECT received_second - epoch_seconds AS delay FROM published_changes)
)
SELECT bin_no, bin_label, count(found_in) AS n_edits
FROM (VALUES
    (1, 'under 1 minute'), (2, '1 to 10 minutes'), (3, '10 to 40 minutes'), (4, '40 minutes to 6 hours'),
    (5, 'over 6 hours'), (6, 'no timestamp')
) AS bins(bin_no, bin_label)
LEFT JOIN binned ON found_in = bin_no
GROUP BY bin_no, bin_label
