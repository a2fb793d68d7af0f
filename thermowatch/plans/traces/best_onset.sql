-- uses: trace_rows, device_settings
WITH points AS (
    SELECT trace_id, t, temperature - setpoint AS excess
    FROM trace_rows r JOIN device_settings s ON r.device_id IS NOT DISTINCT FROM s.device_id
    WHERE temperature BETWEEN -55 AND 125
), errors AS (
    SELECT trace_id, count(*) AS n, onset,
           fsum(pow(excess + 3.96 / 0.239 * (1 - exp(-greatest(t - onset, 0) * 0.239::DOUBLE / 1125.6)), 2)) AS sse,
           sum(pow(excess, 2)) AS flat_sse
    FROM points JOIN (SELECT DISTINCT trace_id, t AS onset FROM points) USING (trace_id)
    GROUP BY trace_id, onset HAVING count(*) >= 5
)
SELECT DISTINCT ON (trace_id) * FROM errors
QUALIFY sse <= min(sse) OVER (PARTITION BY trace_id) + 1e-6
ORDER BY trace_id, onset
