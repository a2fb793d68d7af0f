-- Clean history with each device's setpoint, and the side of its band on which a reading lies.
-- uses: clean_readings, device_settings
SELECT device_id, t, temperature, setpoint,
       CASE WHEN temperature <= setpoint - tolerance THEN 'low'
            WHEN temperature >= setpoint + tolerance THEN 'high' ELSE 'inside' END AS side
FROM clean_readings JOIN device_settings USING (device_id)
