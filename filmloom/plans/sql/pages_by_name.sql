-- uses: top_entities, entity_dictionary, current_pages
-- The first fitting candidate page of every top or popular entity that has one.
SELECT kind, entity_id, title AS page_title, description, summary, content_urls.desktop.page AS source_url, revision,
       edited_at
FROM (
    SELECT kind, entity_id, entity_name FROM top_entities
    UNION SELECT kind, entity_id, entity_name FROM entity_dictionary
)
LEFT JOIN (SELECT DISTINCT tconst AS entity_id, start_year FROM title_basics) USING (entity_id)
JOIN (VALUES
    ('title', 1, ' (# film)'), ('title', 2, ' (film)'), ('title', 3, ' (# TV series)'), ('title', 4, ' (TV series)'),
    ('title', 5, ''),
    ('person', 1, ''), ('person', 2, ' (actor)'), ('person', 3, ' (director)'), ('person', 4, ' (actress)')
) AS forms(kind, attempt, suffix) USING (kind)
JOIN current_pages
    ON title = entity_name || CASE WHEN suffix LIKE '%#%' THEN replace(suffix, '#', CAST(start_year AS VARCHAR))
        ELSE suffix END
WHERE page_type = 'standard' AND regexp_matches(
    lower(concat(description, ' ', summary[1:300])),
    CASE kind WHEN 'title' THEN 'film|series|television|movie|sitcom|drama'
              ELSE 'actor|actress|director|filmmaker|producer|screenwriter|comedian|singer|born' END)
QUALIFY attempt = min(attempt) OVER (PARTITION BY kind, entity_id)
