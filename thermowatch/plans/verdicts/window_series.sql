-- uses: window_readings
SELECT device_id, window_start, t0, list(t - t0 ORDER BY t, reading_id) AS elapsed,
       list(temperature ORDER BY t, reading_id) AS temperatures
FROM (SELECT *, min(t) OVER (PARTITION BY device_id, window_start) AS t0 FROM window_readings)
GROUP BY ALL HAVING count(*) >= 4
