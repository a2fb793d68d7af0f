-- uses: window_verdicts, clean_readings
SELECT w.device_id, window_start, status, mean_temp,
       air.device_id AS ambient_device, air.t AS ambient_t, air.temperature AS ambient_temp
FROM window_verdicts w JOIN devices d USING (device_id)
LEFT JOIN (SELECT * FROM clean_readings JOIN devices USING (device_id) WHERE kind = 'room') AS air
    ON air.room = d.room AND air.t >= window_end - 900 AND air.t < window_end
WHERE status <> 'Stable' AND d.kind = 'incubator'
QUALIFY row_number() OVER (PARTITION BY w.device_id, window_start ORDER BY air.t DESC, air.reading_id DESC) = 1
