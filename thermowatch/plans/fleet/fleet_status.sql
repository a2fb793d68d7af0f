-- uses: profiled_verdicts
WITH backwards AS (
    SELECT *, min(status) OVER w = max(status) OVER w AS unchanged_since
    FROM profiled_verdicts WINDOW w AS (PARTITION BY device_id ORDER BY window_start DESC)
), latest AS (
    SELECT device_id, max(window_start) AS last_window_start, status, arg_max(mean_temp, window_start) AS mean_temp,
           min(window_start) AS status_since
    FROM backwards WHERE unchanged_since GROUP BY device_id, status
)
SELECT device_id, devices.device_id IS NOT NULL AS registered, site, room, latest.* EXCLUDE (device_id)
FROM devices FULL JOIN latest USING (device_id)
