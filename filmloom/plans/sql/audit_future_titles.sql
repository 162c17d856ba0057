-- uses: clean_titles
SELECT count(*) FILTER (start_year > 2026) AS n_future, max(start_year) AS latest_year FROM clean_titles
