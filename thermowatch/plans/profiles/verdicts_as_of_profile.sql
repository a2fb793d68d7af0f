-- 1 - exp(-x) is written as tanh(x / 2) * (1 + exp(-x)), which keeps its digits when a profile makes x tiny.
-- uses: window_readings, profile_versions
WITH members AS (
    SELECT r.device_id, window_start, t, temperature, min(t) OVER (PARTITION BY r.device_id, window_start) AS t0,
           if(isfinite(setpoint), setpoint, 38.2) AS setpoint,
           if(isfinite(tolerance) AND tolerance > 0, tolerance, 0.5) AS tolerance,
           if(isfinite(fit_below) AND fit_below > 0, fit_below, 1.3) AS fit_below,
           if(isfinite(heat_capacity) AND heat_capacity > 0, heat_capacity, 1125.6) AS heat_capacity,
           if(isfinite(heat_loss) AND heat_loss > 0, heat_loss, 0.239) AS heat_loss,
           if(isfinite(heater_power) AND heater_power > 0, heater_power, 3.96) AS heater_power
    FROM window_readings r LEFT JOIN profile_versions v ON r.device_id = v.device_id
        AND window_start * 1000000 >= coalesce(epoch_us(changed_at), -9000000000000000000)
        AND window_start * 1000000 < coalesce(epoch_us(replaced_at), 9000000000000000000)
), windows AS (
    SELECT device_id, window_start, setpoint, tolerance, fit_below, avg(temperature) AS mean_temp,
           sum(pow(temperature - (setpoint - heater_power / heat_loss * tanh((t - t0) * heat_loss / heat_capacity / 2)
                                   * (1 + exp(-(t - t0) * heat_loss / heat_capacity))), 2)) AS sse
    FROM members GROUP BY ALL HAVING count(*) >= 4
)
SELECT device_id, window_start, setpoint, tolerance, sse,
       CASE WHEN mean_temp > setpoint - tolerance AND mean_temp < setpoint + tolerance THEN 'Stable'
            WHEN sse < fit_below THEN 'Unstable' ELSE 'Other' END AS status
FROM windows
