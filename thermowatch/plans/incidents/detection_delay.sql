-- uses: window_verdicts
WITH notes AS (
    SELECT *, floor(epoch_us(started_at) / 1e6)::BIGINT AS s, floor(epoch_us(ended_at) / 1e6)::BIGINT AS e
    FROM incident_notes WHERE device_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT note_id, cause, count(status) AS judged_windows, count(*) FILTER (status <> 'Stable') AS alert_windows,
       min(window_end - s) FILTER (status <> 'Stable') AS delay_s,
       arg_min(status, window_end) FILTER (status <> 'Stable') AS first_status
FROM notes LEFT JOIN window_verdicts w
    ON notes.device_id = w.device_id AND window_end > s AND window_end <= if(e >= s, e, s + 3600) + 300
GROUP BY ALL
