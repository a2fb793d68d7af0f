-- uses: episode_verdicts
WITH crowded AS (
    SELECT room, window_start, device_id, count(*) OVER (PARTITION BY room, window_start) AS devices_off
    FROM episode_verdicts JOIN devices USING (device_id)
    WHERE status = 'Unstable' AND kind = 'incubator' AND room IS NOT NULL QUALIFY devices_off >= 2
), numbered AS (
    SELECT *, window_start - 60 * dense_rank() OVER (PARTITION BY room ORDER BY window_start) AS outage FROM crowded
)
SELECT room, min(window_start) AS outage_start, max(window_start) + 300 AS outage_end,
       max(devices_off) AS peak_devices, count(DISTINCT device_id) AS affected_devices
FROM numbered GROUP BY room, outage
