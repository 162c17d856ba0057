SELECT DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER) AS received_on,
       CASE
           WHEN json_type(p) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
           WHEN (p ->> 'type') IS NULL THEN 'no type'
           WHEN (p ->> 'type') NOT IN ('edit', 'new') THEN 'not an edit'
           WHEN (p ->> 'wiki') IS DISTINCT FROM 'enwiki' THEN 'other wiki'
           WHEN (p ->> 'namespace') IS DISTINCT FROM '0' THEN 'other namespace'
           WHEN coalesce(p ->> 'title', '') = '' THEN 'no title'
           WHEN (p ->> 'timestamp') IS NULL THEN 'published, no timestamp'
           WHEN CAST(p ->> 'timestamp' AS BIGINT) NOT BETWEEN -62135596800 AND 253402300799
               THEN 'published, timestamp out of range'
           ELSE 'published'
       END AS outcome,
       count(*) AS n_messages
FROM (SELECT received_at, CASE WHEN json_valid(payload) THEN payload END AS p FROM change_feed)
GROUP BY received_on, outcome
