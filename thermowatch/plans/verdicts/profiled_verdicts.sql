-- 1 - exp(-x) is written as tanh(x / 2) * (1 + exp(-x)), which keeps its digits when a profile makes x tiny.
-- uses: window_readings, device_settings
SELECT device_id, window_start, count(*) AS n, has_profile, setpoint, avg(temperature) AS mean_temp,
       sum(pow(temperature - (setpoint - heater_power / heat_loss * tanh((t - t0) * heat_loss / heat_capacity / 2)
                               * (1 + exp(-(t - t0) * heat_loss / heat_capacity))), 2)) AS sse,
       CASE WHEN mean_temp > setpoint - tolerance AND mean_temp < setpoint + tolerance THEN 'Stable'
            WHEN sse < fit_below THEN 'Unstable' ELSE 'Other' END AS status
FROM (SELECT *, min(t) OVER (PARTITION BY device_id, window_start) AS t0 FROM window_readings)
JOIN device_settings USING (device_id)
GROUP BY device_id, window_start, has_profile, setpoint, tolerance, fit_below HAVING count(*) >= 4
