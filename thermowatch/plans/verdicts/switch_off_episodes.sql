-- uses: episode_verdicts, window_verdicts
WITH beginnings AS (
    SELECT device_id, window_start AS first_start, onset,
           min(if(status = 'Stable', window_start, NULL)) OVER (PARTITION BY device_id ORDER BY window_start DESC) AS next_stable
    FROM episode_verdicts
    QUALIFY onset IS NOT NULL AND lag(onset) OVER (PARTITION BY device_id ORDER BY window_start) IS NULL
)
SELECT device_id, first_start + 300 AS detected_at, b.onset, next_stable + 300 AS recovered_at,
       count(*) AS episode_windows, count(*) FILTER (e.status = 'Unstable') AS unstable_windows,
       min(mean_temp) FILTER (NOT isnan(mean_temp)) AS lowest_mean
FROM beginnings b JOIN episode_verdicts e USING (device_id) JOIN window_verdicts USING (device_id, window_start)
WHERE window_start >= first_start AND (next_stable IS NULL OR window_start < next_stable)
GROUP BY ALL
