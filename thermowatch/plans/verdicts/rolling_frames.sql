-- uses: device_frame_rows
SELECT device_id, position, t0, list(t - t0 ORDER BY row_no) AS elapsed, avg(temperature) AS mean_temp,
       coalesce(mean_temp > 37.7 AND mean_temp < 38.7, false) AS in_band
FROM device_frame_rows GROUP BY device_id, position, t0
