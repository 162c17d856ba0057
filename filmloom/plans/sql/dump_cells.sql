-- uses: catalog_columns
-- Every cell of the delivered dumps: as text, and as a number where the column and the text allow it.
SELECT line_id, table_name, column_name, data_type, cell,
       CASE
           WHEN data_type IN ('int', 'boolean')
               AND regexp_full_match(cell, '[+-]?[0-9]+') THEN TRY_CAST(cell AS INTEGER)
           WHEN data_type = 'double' AND regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN CAST(cell AS DOUBLE)
       END AS number
FROM (
    SELECT *, nullif(nullif(string_split(line_text, chr(9))[cell_no], ''), '\N') AS cell
    FROM dump_lines JOIN catalog_columns USING (table_name)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
