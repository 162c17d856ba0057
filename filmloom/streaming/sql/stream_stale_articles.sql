-- uses: resolve_articles, current_pages
WITH edits AS (
    SELECT p ->> 'title' AS page_title, CAST(p ->> 'timestamp' AS BIGINT) AS edited
    FROM (SELECT DISTINCT CASE WHEN json_valid(payload) THEN payload END AS p FROM change_feed)
    WHERE (p ->> 'type') IN ('edit', 'new') AND (p ->> 'wiki') = 'enwiki' AND (p ->> 'namespace') = '0'
        AND page_title <> '' AND edited IS NOT NULL
)
SELECT entity_id, page_title, source_url, retrieved_at, count(*) AS n_edits, min(edited) AS first_edit,
       max(edited) AS last_edit
FROM resolve_articles JOIN current_pages ON title = page_title JOIN edits USING (page_title)
WHERE resolved AND coalesce(edited > epoch(TRY_CAST(retrieved_at AS TIMESTAMPTZ)), true)
GROUP BY ALL
