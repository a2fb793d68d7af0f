-- uses: clean_readings
SELECT device_id, floor(t / 3600)::BIGINT * 3600 AS hour_start, count(*) AS n, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS mean_temp, stddev_samp(temperature) AS sd_temp,
       arg_min(temperature, t) AS first_temp, arg_max(temperature, t) AS last_temp
FROM clean_readings GROUP BY ALL
