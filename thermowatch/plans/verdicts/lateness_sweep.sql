-- uses: window_verdicts
WITH allowances AS (
    SELECT unnest([0, 10, 60, 300, 3600, 86400]::BIGINT[]) AS lateness_s
), pairs AS (
    SELECT *, min(t) FILTER (stays) OVER (PARTITION BY lateness_s, device_id, window_start) AS t0
    FROM (SELECT *, received_t < window_end + lateness_s AS stays FROM window_readings, allowances)
), remaining AS (
    SELECT lateness_s, device_id, window_start, count(*) FILTER (stays) AS kept,
           avg(temperature) FILTER (stays) AS mean_temp,
           sum(pow(temperature - (38.2::DOUBLE - 3.96 / 0.239 * (1 - exp(-(t - t0) * 0.239::DOUBLE / 1125.6))), 2)) FILTER (stays) AS sse,
           CASE WHEN mean_temp > 37.7 AND mean_temp < 38.7 THEN 'Stable' WHEN sse < 1.3 THEN 'Unstable' ELSE 'Other' END AS label
    FROM pairs GROUP BY lateness_s, device_id, window_start
)
SELECT lateness_s, coalesce(sum(n - kept), 0)::BIGINT AS dropped_pairs, count(*) FILTER (kept < 4) AS lost_windows,
       count(*) FILTER (kept >= 4) AS judged_windows, count(*) FILTER (kept >= 4 AND label <> status) AS changed_windows
FROM remaining JOIN window_verdicts USING (device_id, window_start) RIGHT JOIN allowances USING (lateness_s)
GROUP BY lateness_s
