-- uses: dump_cells
SELECT max(cell) FILTER (column_name = 'tconst') AS tconst,
       max(cell) FILTER (column_name = 'title_type') AS title_type,
       max(cell) FILTER (column_name = 'primary_title') AS primary_title,
       max(cell) FILTER (column_name = 'original_title') AS original_title,
       max(number) FILTER (column_name = 'is_adult') <> 0 AS is_adult,
       CAST(max(number) FILTER (column_name = 'start_year') AS INTEGER) AS start_year,
       CAST(max(number) FILTER (column_name = 'end_year') AS INTEGER) AS end_year,
       CAST(max(number) FILTER (column_name = 'runtime_minutes') AS INTEGER) AS runtime_minutes,
       max(cell) FILTER (column_name = 'genres') AS genres
FROM dump_cells
WHERE table_name = 'title_basics'
GROUP BY line_id
