-- The latching replay of every trace, by the settings of its own device.
-- uses: trace_frame_rows, device_settings
WITH settings AS (
    SELECT trace_id, s.*
    FROM trace_files f JOIN device_settings s ON f.device_id IS NOT DISTINCT FROM s.device_id
), members AS (
    SELECT * FROM trace_frame_rows JOIN settings USING (trace_id)
), frames AS (
    SELECT trace_id, position,
           coalesce(avg(temperature) > setpoint - tolerance AND avg(temperature) < setpoint + tolerance, false) AS in_band,
           coalesce(sum(pow(temperature - (setpoint - heater_power / heat_loss * (1 - exp(-(t - t0) * heat_loss / heat_capacity))), 2)), 0)
               < fit_below AS fits
    FROM members GROUP BY trace_id, position, setpoint, tolerance, fit_below
), latched AS (
    SELECT *, first_value(if(NOT in_band AND fits, t0, NULL) IGNORE NULLS)
                  OVER (PARTITION BY trace_id ORDER BY position) AS onset
    FROM frames JOIN (SELECT DISTINCT trace_id, position, t0 FROM members) USING (trace_id, position)
)
SELECT trace_id, position, device_id, setpoint, t0, avg(temperature) AS mean_temp, onset,
       coalesce(sum(pow(temperature - (setpoint - heater_power / heat_loss * (1 - exp(-(t - coalesce(onset, t0)) * heat_loss / heat_capacity))), 2)), 0) AS sse,
       CASE WHEN onset IS NULL AND in_band THEN 'normal' WHEN sse < fit_below THEN 'turned_off'
            WHEN sse > misfit_above THEN 'inconclusive' ELSE 'undecided' END AS verdict
FROM latched JOIN members USING (trace_id, position, t0)
GROUP BY trace_id, position, device_id, setpoint, t0, onset, in_band, fit_below, misfit_above
