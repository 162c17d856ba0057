SELECT CAST(floor(epoch(received_at)) AS BIGINT) AS received_second,
       CAST(floor(epoch(received_at) / 86400) AS BIGINT) AS delivery,
       p ->> 'title' AS message_key, p ->> '$.meta.id' AS event_id, p ->> 'wiki' AS wiki, p ->> 'title' AS title,
       p ->> 'type' AS change_type, CAST(p ->> 'namespace' AS INTEGER) AS namespace, p ->> 'user' AS user_name,
       coalesce(CAST(p ->> 'bot' AS BOOLEAN), false) AS bot, coalesce(p ->> 'comment', '') AS comment_text,
       CAST(p ->> 'timestamp' AS BIGINT) AS epoch_seconds, p ->> '$.meta.dt' AS event_time,
       p ->> 'server_name' AS server_name, p ->> 'notify_url' AS url
FROM (SELECT received_at, CASE WHEN json_valid(payload) THEN payload END AS p FROM change_feed)
WHERE change_type IN ('edit', 'new') AND wiki = 'enwiki' AND namespace = 0 AND title <> ''
