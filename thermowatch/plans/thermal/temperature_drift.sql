-- uses: banded_readings
SELECT device_id, DATE '1970-01-01' + floor(t / 86400)::INTEGER AS utc_day, count(*) AS n, setpoint,
       avg(temperature) AS mean_temp, regr_slope(temperature, t - floor(t / 86400) * 86400) * 3600 AS slope_per_hour
FROM banded_readings WHERE temperature > setpoint - 1 AND temperature < setpoint + 1
GROUP BY ALL HAVING count(*) >= 30 AND max(t) - min(t) >= 3600
