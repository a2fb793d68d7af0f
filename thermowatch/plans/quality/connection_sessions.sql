-- uses: parsed_messages
WITH ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sender ORDER BY published_at, message_id) AS step
    FROM (SELECT DISTINCT sender, published_at, message_id,
                 CASE WHEN outcome <> 'notice' THEN 'data' WHEN contains(text, 'disconnected') THEN 'down' ELSE 'up' END AS kind
          FROM parsed_messages WHERE sender IS NOT NULL)
), stretches AS (
    -- A stretch ends with a down, and its first up opens a session.
    SELECT *, count(*) FILTER (kind = 'down') OVER (PARTITION BY sender ORDER BY step DESC) AS stretch FROM ordered
), within_sessions AS (
    SELECT * FROM stretches QUALIFY step >= min(step) FILTER (kind = 'up') OVER (PARTITION BY sender, stretch)
)
SELECT arg_min(message_id, step) AS opening_id, sender, min(published_at) AS opened_at,
       max(published_at) FILTER (kind = 'down') AS closed_at, count(*) FILTER (kind = 'data') AS messages
FROM within_sessions GROUP BY sender, stretch
