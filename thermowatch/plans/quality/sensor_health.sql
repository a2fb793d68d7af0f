SELECT coalesce(device_id, '(unknown)') AS device_id,
       DATE '1970-01-01' + floor(epoch_us(received_at) / 86400e6)::INTEGER AS utc_day,
       count(*) AS row_count, count(*) - count(DISTINCT reading_id) AS repeated_rows,
       count(*) - count(event_time) AS no_time, count(*) - count(temperature) AS no_value,
       count(*) FILTER (isnan(temperature)) AS nan_values, count(*) FILTER (temperature = -127) AS probe_faults,
       count(*) FILTER (NOT isnan(temperature) AND temperature <> -127 AND (temperature < -55 OR temperature > 125))
           AS out_of_range,
       count(*) FILTER (isfinite(temperature) AND isfinite(sensor2) AND abs(sensor2 - (temperature * 1.8 + 32)) < 0.01)
           AS fahrenheit_rows
FROM readings GROUP BY 1, 2
