-- uses: dump_cells
SELECT table_name, column_name, count(cell) AS n_filled, count(cell) - count(number) AS n_malformed,
       min(cell) FILTER (number IS NULL) AS example
FROM catalog_columns LEFT JOIN dump_cells USING (table_name, column_name, data_type)
WHERE data_type <> 'string'
GROUP BY table_name, column_name
