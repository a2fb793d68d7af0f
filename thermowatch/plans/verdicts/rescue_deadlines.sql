-- uses: window_readings, device_settings
WITH members AS (
    SELECT *, min(t) OVER (PARTITION BY device_id, window_start) AS t0
    FROM window_readings JOIN device_settings USING (device_id)
    WHERE isfinite(temperature) AND temperature BETWEEN -55 AND 125 AND temperature <> 85
), windows AS (
    SELECT device_id, window_start, t0, avg(temperature) <= setpoint - 3 AS too_cold,
           avg(temperature) > setpoint - tolerance AND avg(temperature) < setpoint + tolerance AS in_band,
           sum(pow(temperature - (setpoint - heater_power / heat_loss * (1 - exp(-(t - t0) * heat_loss / heat_capacity))), 2))
               < fit_below AS fits
    FROM members GROUP BY device_id, window_start, t0, setpoint, tolerance, fit_below HAVING count(*) >= 4
), stretches AS (
    SELECT *, sum(in_band::INTEGER) OVER (PARTITION BY device_id ORDER BY window_start) AS stretch FROM windows
), beginnings AS (
    SELECT device_id, stretch, min(window_start) + 300 AS detected_at, arg_min(t0, window_start) AS onset
    FROM stretches WHERE NOT in_band AND fits GROUP BY ALL
)
SELECT device_id, detected_at, onset,
       (SELECT min(window_start) + 150 FROM stretches s
        WHERE s.device_id = b.device_id AND s.stretch = b.stretch AND too_cold AND window_start + 300 >= detected_at) AS too_cold_at,
       onset + floor(-heat_capacity / heat_loss * ln(nullif(greatest(1 - 3 * heat_loss / heater_power, 0), 0)))::BIGINT AS deadline,
       deadline - detected_at AS seconds_to_act
FROM beginnings b JOIN device_settings USING (device_id)
