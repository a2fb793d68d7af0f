-- uses: window_verdicts
WITH judged AS (
    SELECT tolerance, fit_below, device_id,
           CASE WHEN device_id IS NULL THEN NULL
                WHEN mean_temp > 38.2 - tolerance AND mean_temp < 38.2 + tolerance THEN 'Stable'
                WHEN sse < fit_below THEN 'Unstable' ELSE 'Other' END AS label
    FROM unnest([0.25, 0.5, 0.75, 1.0]::DOUBLE[]) AS bands(tolerance)
    JOIN unnest([0.65, 1.3, 2.0, 2.6]::DOUBLE[]) AS limits(fit_below) ON true
    LEFT JOIN window_verdicts ON true
)
SELECT tolerance, fit_below, count(*) FILTER (label = 'Stable') AS stable_windows,
       count(*) FILTER (label = 'Unstable') AS unstable_windows, count(*) FILTER (label = 'Other') AS other_windows,
       count(DISTINCT device_id) FILTER (label <> 'Stable') AS alerted_devices
FROM judged GROUP BY ALL
