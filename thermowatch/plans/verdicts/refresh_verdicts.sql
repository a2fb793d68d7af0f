-- uses: window_readings
WITH loaded AS (
    SELECT *, DATE '1970-01-01' + floor(received_t / 86400)::INTEGER AS arrival FROM window_readings
), seen AS (
    SELECT *, min(t) OVER (PARTITION BY device_id, window_start, load_day) AS t0
    FROM loaded JOIN (SELECT DISTINCT device_id, window_start, arrival AS load_day FROM loaded) USING (device_id, window_start)
    WHERE arrival <= load_day
), versions AS (
    SELECT device_id, window_start, load_day, count(*) AS n, avg(temperature) AS mean_temp,
           sum(pow(temperature - (38.2::DOUBLE - 3.96 / 0.239 * (1 - exp(-(t - t0) * 0.239::DOUBLE / 1125.6))), 2)) AS sse,
           CASE WHEN mean_temp > 37.7 AND mean_temp < 38.7 THEN 'Stable' WHEN sse < 1.3 THEN 'Unstable' ELSE 'Other' END AS label
    FROM seen GROUP BY device_id, window_start, load_day HAVING count(*) >= 4
)
SELECT device_id, window_start, max(n) AS n, arg_max(label, load_day) AS status, min(load_day) AS first_load,
       arg_min(label, load_day) AS first_status, max(load_day) AS last_load
FROM versions GROUP BY ALL
