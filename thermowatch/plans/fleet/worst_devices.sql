-- uses: profiled_verdicts
WITH days AS (
    SELECT site, DATE '1970-01-01' + floor(window_start / 86400)::INTEGER AS utc_day, device_id,
           count(*) FILTER (status <> 'Stable') AS alert_windows, count(*) AS judged_windows
    FROM profiled_verdicts JOIN devices USING (device_id) WHERE kind = 'incubator' AND site IS NOT NULL GROUP BY ALL
)
SELECT site, utc_day, row_number() OVER (PARTITION BY site, utc_day ORDER BY alert_windows DESC, device_id)::INTEGER AS place,
       device_id, alert_windows, judged_windows
FROM days WHERE alert_windows > 0 QUALIFY place <= 3
