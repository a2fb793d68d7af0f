-- The accepted lines of all trace files.
-- uses: trace_lines
SELECT trace_id, line_no, device_id, t, temperature FROM trace_lines WHERE t IS NOT NULL
