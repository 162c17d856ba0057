-- uses: early_peak_actors
SELECT bin_no, bin_label, count(nconst) AS n_people
FROM (VALUES (1, '0-0.25', 0, 0.25), (2, '0.25-0.5', 0.25, 0.5), (3, '0.5-1', 0.5, 1), (4, '1-2', 1, 2),
    (5, '2+', 2, 10))
    AS t(bin_no, bin_label, low, high)
LEFT JOIN early_peak_actors ON rating_drop > low AND rating_drop <= high
GROUP BY ALL
