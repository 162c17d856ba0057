-- uses: dump_cells
SELECT table_name, column_name, count(line_id) AS n_rows, count(line_id) - count(amount) AS n_null,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total
FROM catalog_columns
LEFT JOIN (
    SELECT table_name, column_name, line_id,
           CASE data_type WHEN 'string' THEN length(cell) WHEN 'boolean' THEN CAST(number <> 0 AS INTEGER)
               ELSE number END AS amount
    FROM dump_cells
) USING (table_name, column_name)
GROUP BY ALL
