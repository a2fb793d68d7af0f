-- uses: clean_readings, ingest_messages
WITH source AS (
    SELECT device_id, t, arg_max(temperature, message_id) AS sent
    FROM ingest_messages WHERE temperature BETWEEN -55 AND 125 GROUP BY ALL
)
SELECT device_id, t, coalesce(sent, c.temperature) AS temperature,
       CASE WHEN sent IS NULL THEN 'kept' WHEN c.temperature IS NULL THEN 'inserted'
            WHEN sent = c.temperature THEN 'confirmed' ELSE 'updated' END AS outcome
FROM clean_readings c FULL JOIN source USING (device_id, t)
