-- uses: timed_readings, cadence_and_lag
WITH members AS (
    SELECT device_id, median_lag_s AS shift_s, t + shift_s AS corrected, temperature, received_t,
           (floor(corrected / 60)::BIGINT - back) * 60 AS window_start, only_on_time
    FROM timed_readings JOIN cadence_and_lag USING (device_id), unnest([0, 1, 2, 3, 4]) AS steps(back),
         unnest([false, true]) AS views(only_on_time)
    WHERE temperature IS NOT NULL AND (NOT only_on_time OR received_t < window_start + 300)
), judged AS (
    SELECT device_id, window_start, only_on_time, shift_s, count(*) AS n, avg(temperature) AS mean_temp,
           sum(pow(temperature - (38.2::DOUBLE - 3.96 / 0.239 * (1 - exp(-(corrected - t0) * 0.239::DOUBLE / 1125.6))), 2)) AS sse,
           CASE WHEN mean_temp > 37.7 AND mean_temp < 38.7 THEN 'Stable' WHEN sse < 1.3 THEN 'Unstable' ELSE 'Other' END AS status
    FROM (SELECT *, min(corrected) OVER (PARTITION BY device_id, window_start, only_on_time) AS t0 FROM members)
    GROUP BY device_id, window_start, only_on_time, shift_s HAVING count(*) >= 4
)
SELECT whole.* EXCLUDE (only_on_time), coalesce(counted.n, 0) AS on_time_readings, punctual.status AS on_time_status
FROM (FROM judged WHERE NOT only_on_time) AS whole
LEFT JOIN (FROM judged WHERE only_on_time) AS punctual USING (device_id, window_start)
LEFT JOIN (SELECT device_id, window_start, count(*) AS n FROM members WHERE only_on_time GROUP BY ALL) AS counted
    USING (device_id, window_start)
