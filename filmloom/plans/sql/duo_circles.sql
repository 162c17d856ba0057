-- uses: duo_lift
WITH RECURSIVE links AS (SELECT director AS a, actor AS b FROM duo_lift UNION SELECT actor, director FROM duo_lift),
reached(nconst, other) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT b, other FROM reached JOIN links ON a = nconst AND other < b
),
circles AS (SELECT nconst, min(other) AS circle_id FROM reached GROUP BY nconst)
SELECT nconst, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size, n_partners
FROM circles JOIN (SELECT a AS nconst, count(*) AS n_partners FROM links GROUP BY a) USING (nconst)
