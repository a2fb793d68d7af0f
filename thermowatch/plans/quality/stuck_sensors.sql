-- uses: timed_readings
WITH seconds AS (
    SELECT device_id, t, arg_max(temperature, reading_id) AS temperature
    FROM timed_readings WHERE isfinite(temperature) GROUP BY ALL
), marked AS (
    SELECT *, if(temperature = lag(temperature) OVER w AND t - lag(t) OVER w <= 600, 0, 1) AS starts
    FROM seconds WINDOW w AS (PARTITION BY device_id ORDER BY t)
)
SELECT device_id, min(t) AS start_t, max(t) AS end_t, count(*) AS n, temperature,
       temperature > 37.7 AND temperature < 38.7 AS looks_stable
FROM (SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY t) AS run FROM marked)
GROUP BY device_id, run, temperature HAVING count(*) >= 10 AND max(t) - min(t) >= 1200
