-- uses: live_verdicts
SELECT json_object('sensor', device_id, 'window_start', window_start, 'window_end', window_start + 300)::VARCHAR AS key,
       json_object('sensor', device_id, 'stable', status)::VARCHAR AS value
FROM live_verdicts WHERE status <> 'Stable'
