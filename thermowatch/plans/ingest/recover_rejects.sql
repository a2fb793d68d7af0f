-- uses: parsed_messages
WITH rejects AS (
    SELECT DISTINCT message_id, outcome AS reason, coalesce(device_id, sender) AS name, coalesce(t, published_t) AS second,
           t IS NULL AS by_broker, temperature, outcome IN ('bad_timestamp', 'no_device') AND name IS NOT NULL AS usable
    FROM parsed_messages WHERE outcome NOT IN ('accepted', 'notice')
)
SELECT message_id, reason,
       CASE WHEN NOT usable THEN 'unusable'
            WHEN EXISTS (SELECT 1 FROM parsed_messages m WHERE m.outcome = 'accepted' AND m.device_id = r.name
                         AND m.t = r.second AND m.temperature = r.temperature)
              OR EXISTS (SELECT 1 FROM rejects e WHERE e.usable AND e.message_id < r.message_id AND e.name = r.name
                         AND e.second = r.second AND e.temperature = r.temperature) THEN 'duplicate'
            ELSE 'recovered' END AS outcome,
       if(usable, name, NULL) AS device_id, if(usable, second, NULL) AS t, if(usable, by_broker, NULL) AS broker_time,
       if(usable, temperature, NULL) AS temperature
FROM rejects r
