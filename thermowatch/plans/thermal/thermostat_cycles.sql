-- uses: banded_readings
WITH rises AS (
    SELECT device_id, t FROM banded_readings
    WHERE temperature >= setpoint + 0.125 OR temperature <= setpoint - 0.125
    QUALIFY temperature > setpoint AND lag(temperature) OVER (PARTITION BY device_id ORDER BY t) < setpoint
), spans AS (
    SELECT device_id, t AS start_t, lead(t) OVER (PARTITION BY device_id ORDER BY t) - t AS period FROM rises
), swings AS (
    SELECT s.device_id, start_t, period, max(temperature) - min(temperature) AS swing
    FROM banded_readings r ASOF JOIN spans s ON r.device_id = s.device_id AND r.t >= s.start_t
    WHERE period <= 1800 GROUP BY ALL
)
SELECT device_id, DATE '1970-01-01' + floor(start_t / 86400)::INTEGER AS utc_day, count(*) AS cycles,
       avg(period) AS mean_period_s, avg(swing) AS mean_swing
FROM swings GROUP BY ALL
