-- The steps between the distinct seconds in which a device reported, and its median step.
-- uses: timed_readings
SELECT *, quantile_disc(step, 0.5) OVER (PARTITION BY device_id) AS usual_step
FROM (SELECT *, t - lag(t) OVER (PARTITION BY device_id ORDER BY t) AS step
      FROM (SELECT DISTINCT device_id, t FROM timed_readings))
