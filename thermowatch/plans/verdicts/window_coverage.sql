-- uses: window_readings
SELECT device_id, DATE '1970-01-01' + floor(window_start / 86400)::INTEGER AS utc_day,
       count(*) FILTER (n >= 4) AS judged_windows, count(*) FILTER (n < 4) AS thin_windows,
       judged_windows / count(*) AS judged_share, max(n) AS max_readings
FROM (SELECT device_id, window_start, count(*) AS n FROM window_readings GROUP BY ALL) GROUP BY 1, 2
