-- uses: clean_readings
WITH falling AS (
    SELECT r.device_id, r.t, r.temperature, b.temperature - r.temperature AS fall,
           if(r.t - lag(r.t) OVER (PARTITION BY r.device_id ORDER BY r.t) <= 300, 0, 1) AS starts
    FROM clean_readings r ASOF JOIN clean_readings b ON r.device_id = b.device_id AND r.t - 120 >= b.t
    WHERE b.t >= r.t - 300 AND b.temperature - r.temperature >= 1.25
)
SELECT device_id, min(t) AS start_t, max(t) AS end_t, count(*) AS n, max(fall) AS max_fall, min(temperature) AS min_temp
FROM (SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY t) AS run FROM falling)
GROUP BY device_id, run HAVING count(*) >= 2
