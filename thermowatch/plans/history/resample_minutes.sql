-- uses: clean_readings
WITH steps AS (
    SELECT *, lead(t) OVER w AS next_t, lead(temperature) OVER w AS next_temperature
    FROM clean_readings WINDOW w AS (PARTITION BY device_id ORDER BY t)
)
SELECT device_id, t AS minute_t, temperature, true AS measured FROM steps WHERE t % 60 = 0
UNION ALL
SELECT device_id, minute_t, temperature + (next_temperature - temperature) * (minute_t - t) / (next_t - t), false
FROM (SELECT *, unnest(range(floor(t / 60)::BIGINT * 60 + 60, next_t, 60)) AS minute_t FROM steps WHERE next_t - t <= 300)
