-- uses: published_changes, entity_dictionary
SELECT delivery, epoch_seconds, wiki, title, kind, entity_id, entity_name, user_name, bot, url
FROM (SELECT *, lower(regexp_extract(title, '\(([^)]*)\)[\s\v]*$', 1)) AS qualifier FROM published_changes)
JOIN entity_dictionary ON match_key = trim(lower(regexp_replace(title, '[\s\v]*\([^)]*\)[\s\v]*$', '')), ' ')
WHERE epoch_seconds IS NOT NULL AND (qualifier = '' OR regexp_matches(
    qualifier,
    CASE kind WHEN 'title' THEN 'film|tv|series|television|movie'
        ELSE 'actor|actress|director|filmmaker|producer|screenwriter' END))
