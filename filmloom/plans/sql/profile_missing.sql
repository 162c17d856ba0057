-- uses: catalog_columns, catalog_cells
SELECT *, row_number() OVER (ORDER BY missing_pct DESC NULLS LAST, table_name, column_name) <= 5 AS in_top_five
FROM (
    SELECT table_name, column_name, data_type, count(present) AS n_rows, count(present) - count(cell) AS null_count,
           count(*) FILTER (trim(cell, ' ') = '') AS empty_count,
           100 * null_count / nullif(n_rows, 0) AS null_pct,
           100 * empty_count / nullif(n_rows, 0) AS empty_pct,
           100 * (null_count + empty_count) / nullif(n_rows, 0) AS missing_pct
    FROM catalog_columns LEFT JOIN (SELECT *, true AS present FROM catalog_cells) USING (table_name, column_name)
    GROUP BY table_name, column_name, data_type
)
