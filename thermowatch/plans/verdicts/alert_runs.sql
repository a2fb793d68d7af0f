-- uses: window_verdicts
WITH marked AS (
    SELECT *, if(lag(status) OVER w <> 'Stable' AND window_start - lag(window_start) OVER w <= 300, 0, 1) AS starts
    FROM window_verdicts WINDOW w AS (PARTITION BY device_id ORDER BY window_start)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY window_start) AS run FROM marked WHERE status <> 'Stable'
)
SELECT device_id, min(window_start) AS run_start, max(window_end) AS run_end, count(*) AS alert_windows,
       count(*) FILTER (status = 'Unstable') AS unstable_windows, arg_min(status, window_start) AS first_status,
       min(mean_temp) FILTER (NOT isnan(mean_temp)) AS lowest_mean
FROM numbered GROUP BY device_id, run
