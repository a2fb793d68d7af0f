-- uses: timed_readings
SELECT device_id, t, reading_id, temperature, sensor2, count(*) OVER (PARTITION BY device_id, t) AS copies
FROM timed_readings WHERE isfinite(temperature) AND temperature BETWEEN -55 AND 125
QUALIFY row_number() OVER (PARTITION BY device_id, t ORDER BY reading_id DESC) = 1
