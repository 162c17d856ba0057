-- uses: one_hit_directors
SELECT bin_no, bin_label, count(nconst) AS n_directors
FROM (VALUES (1, '2', 1, 2), (2, '3-4', 2, 4), (3, '5-9', 4, 9), (4, '10+', 9, 1000000))
    AS t(bin_no, bin_label, low, high)
LEFT JOIN one_hit_directors ON n_others > low AND n_others <= high
GROUP BY ALL
