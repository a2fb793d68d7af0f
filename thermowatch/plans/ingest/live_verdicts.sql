-- uses: punctual_readings
SELECT device_id, window_start, avg(temperature) AS mean_temp,
       sum(pow(temperature - (38.2::DOUBLE - 3.96 / 0.239 * (1 - exp(-(t - t0) * 0.239::DOUBLE / 1125.6))), 2)) AS sse,
       CASE WHEN mean_temp > 37.7 AND mean_temp < 38.7 THEN 'Stable' WHEN sse < 1.3 THEN 'Unstable' ELSE 'Other' END AS status
FROM punctual_readings GROUP BY device_id, window_start HAVING count(*) >= 4
