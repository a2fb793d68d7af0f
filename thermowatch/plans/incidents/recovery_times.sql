-- uses: banded_readings
WITH ends AS (
    SELECT note_id, device_id, cause, coalesce(model, '(unknown)') AS model, floor(epoch_us(ended_at) / 1e6)::BIGINT AS e
    FROM incident_notes LEFT JOIN devices USING (device_id)
    WHERE device_id IS NOT NULL AND cause IS NOT NULL AND ended_at IS NOT NULL
), waits AS (
    SELECT note_id, model, cause, min(t - e) AS wait
    FROM ends LEFT JOIN (SELECT * FROM banded_readings WHERE side = 'inside') AS r
        ON ends.device_id = r.device_id AND t BETWEEN e AND e + 7200
    GROUP BY ALL
), sorted AS (
    SELECT model, cause, count(*) AS notes, count(wait) AS recovered, list(wait ORDER BY wait NULLS LAST) AS times
    FROM waits GROUP BY ALL
)
SELECT * EXCLUDE (times), times[(recovered + 1) // 2] AS median_s, times[(9 * recovered + 9) // 10] AS p90_s FROM sorted
