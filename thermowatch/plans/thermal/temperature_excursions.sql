-- uses: banded_readings
WITH marked AS (
    SELECT *, abs(temperature - setpoint) AS deviation, lag(abs(temperature - setpoint)) OVER w AS previous_deviation,
           t - lag(t) OVER w AS step, if(side = lag(side) OVER w AND t - lag(t) OVER w <= 300, 0, 1) AS starts
    FROM banded_readings WINDOW w AS (PARTITION BY device_id ORDER BY t)
)
SELECT device_id, min(t) AS start_t, max(t) AS end_t, side, count(*) AS n, max(deviation) AS peak_deviation,
       sum((deviation + previous_deviation) / 2 * step / 60) FILTER (starts = 0) AS degree_minutes
FROM (SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY t) AS run FROM marked)
WHERE side <> 'inside' GROUP BY device_id, run, side HAVING max(t) - min(t) >= 600
