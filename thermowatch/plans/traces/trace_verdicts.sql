-- The latching replay of every trace.
-- uses: trace_frame_rows
WITH frames AS (
    SELECT trace_id, position, t0, avg(temperature) AS mean_temp,
           coalesce(mean_temp > 37.7 AND mean_temp < 38.7, false) AS in_band,
           coalesce(sum(pow(temperature - (38.2::DOUBLE - 3.96 / 0.239 * (1 - exp(-(t - t0) * 0.239::DOUBLE / 1125.6))), 2)), 0) AS own_sse
    FROM trace_frame_rows GROUP BY trace_id, position, t0
), latched AS (
    SELECT *, first_value(if(NOT in_band AND own_sse < 1.3, t0, NULL) IGNORE NULLS)
                  OVER (PARTITION BY trace_id ORDER BY position) AS onset
    FROM frames
), scored AS (
    SELECT latched.*,
           coalesce(sum(pow(temperature - (38.2::DOUBLE - 3.96 / 0.239 * (1 - exp(-(t - coalesce(onset, t0)) * 0.239::DOUBLE / 1125.6))), 2)), 0) AS sse
    FROM latched JOIN trace_frame_rows USING (trace_id, position, t0) GROUP BY ALL
)
SELECT *,
       CASE WHEN onset IS NULL AND in_band THEN 'normal' WHEN sse < 1.3 THEN 'turned_off'
            WHEN sse > 2.0 THEN 'inconclusive' ELSE 'undecided' END AS verdict
FROM scored
