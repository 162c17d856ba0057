-- uses: enrich_films
SELECT 100 * count(DISTINCT tconst) FILTER (synopsis IS NOT NULL) / nullif(count(DISTINCT tconst), 0)
           AS pct_films_with_synopsis,
       100 * avg(CAST(source_url IS NOT NULL AS INTEGER)) FILTER (note = 'article found but no Plot section')
           AS pct_no_plot_with_url
FROM enrich_films
