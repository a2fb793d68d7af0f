-- The usable settings of every device that has readings or traces.
SELECT known.device_id, device_profiles.device_id IS NOT NULL AS has_profile,
       if(isfinite(setpoint), setpoint, 38.2) AS setpoint,
       if(isfinite(tolerance) AND tolerance > 0, tolerance, 0.5) AS tolerance,
       if(isfinite(fit_below) AND fit_below > 0, fit_below, 1.3) AS fit_below,
       if(isfinite(misfit_above) AND misfit_above > 0, misfit_above, 2.0) AS misfit_above,
       if(isfinite(heat_capacity) AND heat_capacity > 0, heat_capacity, 1125.6) AS heat_capacity,
       if(isfinite(heat_loss) AND heat_loss > 0, heat_loss, 0.239) AS heat_loss,
       if(isfinite(heater_power) AND heater_power > 0, heater_power, 3.96) AS heater_power
FROM (SELECT device_id FROM readings UNION SELECT device_id FROM trace_files) AS known
LEFT JOIN device_profiles ON known.device_id = device_profiles.device_id
