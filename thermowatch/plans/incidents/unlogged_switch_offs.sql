-- uses: switch_off_episodes, episode_verdicts
WITH notes AS (
    SELECT device_id, floor(epoch_us(started_at) / 1e6)::BIGINT AS s, floor(epoch_us(ended_at) / 1e6)::BIGINT AS e
    FROM incident_notes
), lasting AS (
    SELECT o.*, max(window_start) + 300 AS cooled_until
    FROM switch_off_episodes o JOIN episode_verdicts v ON o.device_id = v.device_id AND status = 'Unstable'
        AND window_start + 300 >= detected_at AND window_start + 300 < coalesce(recovered_at, 9000000000000000000)
    WHERE unstable_windows >= 10 GROUP BY ALL
)
SELECT * FROM lasting WHERE NOT EXISTS (
    SELECT 1 FROM notes
    WHERE notes.device_id = lasting.device_id AND s - 300 <= cooled_until AND onset <= if(e >= s, e, s + 3600) + 300
)
