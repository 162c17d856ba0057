-- uses: current_pages
WITH patterns AS (SELECT '\n==+[\s\v\x{85}\pZ]*(.+?)[\s\v\x{85}\pZ]*==+\n' AS heading,
    '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$' AS outer_space),
pieces AS (
    SELECT title, outer_space, regexp_split_to_array(chr(10) || body, heading) AS texts,
           [lower(name) IN ('plot', 'synopsis', 'plot summary', 'premise', 'story')
            FOR name IN regexp_extract_all(chr(10) || body, heading, 1)] AS is_plot
    FROM current_pages, patterns
)
SELECT title, regexp_replace(texts[1], outer_space, '', 'g') AS intro,
       regexp_replace(texts[list_position(is_plot, true) + 1], outer_space, '', 'g') AS plot,
       nullif(trim(regexp_replace(regexp_replace(intro, '[\s\v]+', ' ', 'g'), '\[[0-9]+\]', '', 'g'), ' '),
       '') AS intro_clean,
       nullif(trim(regexp_replace(regexp_replace(plot, '[\s\v]+', ' ', 'g'), '\[[0-9]+\]', '', 'g'), ' '),
       '') AS plot_clean
FROM pieces
