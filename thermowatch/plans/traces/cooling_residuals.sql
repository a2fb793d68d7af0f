-- uses: trace_verdicts
WITH latches AS (
    SELECT trace_id, onset, min(position) AS position FROM trace_verdicts WHERE onset IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT trace_id, onset, min(line_no) AS first_line
    FROM latches JOIN trace_frame_rows USING (trace_id, position) GROUP BY ALL
), residuals AS (
    SELECT trace_id, line_no, t - onset AS elapsed,
           38.2::DOUBLE - 3.96 / 0.239 * (1 - exp(-(t - onset) * 0.239::DOUBLE / 1125.6)) AS expected,
           temperature - expected AS residual
    FROM starts JOIN trace_rows USING (trace_id) WHERE line_no >= first_line
)
SELECT *, sum(coalesce(pow(residual, 2), 0)) OVER (PARTITION BY trace_id ORDER BY line_no) AS running_sse
FROM residuals
