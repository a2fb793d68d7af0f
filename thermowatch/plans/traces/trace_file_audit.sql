-- uses: trace_lines
WITH lines AS (
    SELECT *, t < lag(t) OVER (PARTITION BY trace_id, t IS NULL ORDER BY line_no) AS steps_back FROM trace_lines
)
SELECT trace_id, count(line_no) > 0 AS header_ok, count(t) AS accepted_lines,
       count(*) FILTER (line_no > 1 AND t IS NULL AND line <> '') AS bad_lines,
       count(t) FILTER (temperature IS NULL) AS missing_values,
       count(*) FILTER (steps_back) AS backward_steps,
       count(t) - count(DISTINCT t) AS repeated_times,
       min(t) AS min_t, max(t) AS max_t,
       accepted_lines >= 5 AND backward_steps = 0 AS fit_for_replay
FROM trace_files LEFT JOIN lines USING (trace_id) GROUP BY trace_id
