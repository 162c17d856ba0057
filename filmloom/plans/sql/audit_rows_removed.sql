-- uses: clean_catalog
SELECT * EXCLUDE (null_cells) FROM clean_catalog
