-- uses: reporting_steps
SELECT device_id, t - step AS gap_start, t AS gap_end, usual_step, step // usual_step - 1 AS missed_readings
FROM reporting_steps WHERE step > 300 AND step > 3 * usual_step
