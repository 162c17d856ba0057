-- uses: clean_titles
SELECT * FROM clean_titles
WHERE title_type = 'movie' AND is_adult IS NOT TRUE AND start_year IS NOT NULL AND runtime_minutes > 40
