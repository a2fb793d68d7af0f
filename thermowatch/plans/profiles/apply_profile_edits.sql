-- uses: profile_versions
SELECT device_id, setpoint, tolerance, fit_below, misfit_above, heat_capacity, heat_loss, heater_power,
       edit_id AS last_edit_id
FROM profile_versions WHERE replaced_at IS NULL AND present
