-- uses: duo_lift
SELECT bin_no, bin_label, count(lift) AS n_duos
FROM (VALUES (1, 'below -1', -10, -1), (2, '-1 to -0.5', -1, -0.5), (3, '-0.5 to 0', -0.5, 0),
             (4, '0 to 0.5', 0, 0.5), (5, '0.5 to 1', 0.5, 1), (6, '1 or more', 1, 10)) AS t(bin_no, bin_label, low,
             high)
LEFT JOIN duo_lift ON lift >= low AND lift < high
GROUP BY ALL
