-- uses: reporting_steps
WITH ranked AS (
    SELECT device_id, received_t - t AS lag_s,
           100 * row_number() OVER (PARTITION BY device_id ORDER BY received_t - t) / count(*) OVER (PARTITION BY device_id)
               AS reached,
           t < max(t) OVER (PARTITION BY device_id ORDER BY epoch_us(received_at)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken
    FROM (SELECT DISTINCT * FROM timed_readings)
)
SELECT device_id, count(*) AS n, usual_step AS median_step_s, min(lag_s) AS min_lag_s,
       min(lag_s) FILTER (reached >= 50) AS median_lag_s, min(lag_s) FILTER (reached >= 95) AS p95_lag_s,
       count(*) FILTER (overtaken) AS out_of_order
FROM ranked JOIN (SELECT DISTINCT device_id, usual_step FROM reporting_steps) USING (device_id) GROUP BY ALL
