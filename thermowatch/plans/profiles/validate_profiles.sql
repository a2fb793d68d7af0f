-- uses: clean_readings
WITH typed AS (
    SELECT device_id,
           list_filter([if(isfinite(fit_below) AND fit_below > 0 OR fit_below IS NULL, NULL, 'fit_below'),
                        if(isfinite(heat_capacity) AND heat_capacity > 0 OR heat_capacity IS NULL, NULL, 'heat_capacity'),
                        if(isfinite(heat_loss) AND heat_loss > 0 OR heat_loss IS NULL, NULL, 'heat_loss'),
                        if(isfinite(heater_power) AND heater_power > 0 OR heater_power IS NULL, NULL, 'heater_power'),
                        if(isfinite(misfit_above) AND misfit_above > 0 OR misfit_above IS NULL, NULL, 'misfit_above'),
                        if(isfinite(setpoint) OR setpoint IS NULL, NULL, 'setpoint'),
                        if(isfinite(tolerance) AND tolerance > 0 OR tolerance IS NULL, NULL, 'tolerance')],
                       lambda name: name IS NOT NULL) AS bad_settings,
           if(isfinite(fit_below) AND fit_below > 0, fit_below, 1.3)
               > if(isfinite(misfit_above) AND misfit_above > 0, misfit_above, 2.0) AS limits_crossed,
           if(isfinite(setpoint), setpoint, 38.2) AS middle, if(isfinite(tolerance) AND tolerance > 0, tolerance, 0.5) AS width
    FROM device_profiles
), usual AS (SELECT device_id, quantile_disc(temperature, 0.5) AS usual_temp FROM clean_readings GROUP BY device_id)
SELECT device_id, bad_settings, limits_crossed, device_id IN (SELECT device_id FROM devices) AS registered, usual_temp,
       CASE WHEN usual_temp IS NULL THEN 'no_history'
            WHEN usual_temp > middle - width AND usual_temp < middle + width THEN 'fits'
            WHEN usual_temp > (middle - 32) / 1.8 - width AND usual_temp < (middle - 32) / 1.8 + width THEN 'fahrenheit'
            ELSE 'off' END AS band_check,
       len(bad_settings) = 0 AND NOT limits_crossed AND band_check <> 'fahrenheit' AS accepted
FROM typed LEFT JOIN usual USING (device_id)
