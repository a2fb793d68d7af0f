-- Each device's profile at first and after each of its edits, applied one by one.
WITH RECURSIVE edits AS MATERIALIZED (
    SELECT *, edit_kind = 'set' AS sets, row_number() OVER (PARTITION BY device_id ORDER BY changed_at, edit_id) AS step
    FROM (SELECT DISTINCT * FROM profile_edits WHERE edit_kind IN ('set', 'drop'))
), walk AS (
    SELECT device_id, 0::BIGINT AS step, NULL::TIMESTAMPTZ AS changed_at, NULL::BIGINT AS edit_id,
           p.device_id IS NOT NULL AS present, p.* EXCLUDE (device_id)
    FROM device_profiles p FULL JOIN (SELECT DISTINCT device_id FROM edits) USING (device_id)
    UNION ALL
    SELECT e.device_id, e.step, e.changed_at, e.edit_id, sets, if(sets, e.setpoint, NULL), if(sets, e.tolerance, NULL),
           if(sets, fit_below, NULL), if(sets, misfit_above, NULL), if(sets, heat_capacity, NULL),
           if(sets, heat_loss, NULL), if(sets, heater_power, NULL)
    FROM walk JOIN edits e ON e.device_id = walk.device_id AND e.step = walk.step + 1
)
SELECT *, lead(changed_at) OVER (PARTITION BY device_id ORDER BY step) AS replaced_at FROM walk
