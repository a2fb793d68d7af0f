-- uses: profiled_trace_verdicts
SELECT trace_id, s.setpoint,
       count(*) FILTER (verdict = 'normal') AS normal_frames,
       count(*) FILTER (verdict = 'turned_off') AS turned_off_frames,
       count(*) FILTER (verdict = 'inconclusive') AS inconclusive_frames,
       count(*) FILTER (verdict = 'undecided') AS undecided_frames,
       min(judged.onset) AS onset, min(position) FILTER (judged.onset IS NOT NULL) AS latch_position
FROM trace_files f JOIN device_settings s ON f.device_id IS NOT DISTINCT FROM s.device_id
LEFT JOIN profiled_trace_verdicts AS judged USING (trace_id) GROUP BY trace_id, s.setpoint
