-- uses: profiled_verdicts
WITH placed AS (
    SELECT device_id, status, coalesce(site, '(unknown)') AS at_site, coalesce(room, '(unknown)') AS in_room
    FROM profiled_verdicts LEFT JOIN devices USING (device_id)
)
SELECT CASE WHEN at_site IS NULL THEN 'fleet' WHEN in_room IS NULL THEN 'site' ELSE 'room' END AS grain,
       coalesce(at_site, '(all)') AS site, coalesce(in_room, '(all)') AS room,
       count(DISTINCT device_id) AS judged_devices,
       count(DISTINCT device_id) FILTER (status <> 'Stable') AS alerted_devices, count(*) AS judged_windows,
       count(*) FILTER (status = 'Unstable') AS unstable_windows, count(*) FILTER (status = 'Other') AS other_windows,
       (unstable_windows + other_windows) / judged_windows AS alert_share
FROM placed GROUP BY ROLLUP (at_site, in_room) HAVING count(*) > 0
