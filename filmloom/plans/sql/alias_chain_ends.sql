-- uses: current_pages
WITH RECURSIVE aliases AS (SELECT title, alias_of FROM current_pages WHERE alias_of IS NOT NULL),
ended(title, final_title, hops) AS (
    SELECT title, alias_of, 1 FROM aliases WHERE alias_of NOT IN (SELECT title FROM aliases)
    UNION ALL SELECT aliases.title, final_title, hops + 1 FROM ended JOIN aliases ON alias_of = ended.title
)
SELECT title, final_title, hops,
       CASE WHEN hops IS NULL THEN 'loop' WHEN final_title IN (SELECT title FROM current_pages) THEN 'resolved'
           ELSE 'missing' END AS status
FROM aliases LEFT JOIN ended USING (title)
