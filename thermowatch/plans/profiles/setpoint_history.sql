-- uses: profile_versions
WITH bands AS (
    SELECT device_id, step, changed_at,
           if(isfinite(setpoint), setpoint, 38.2) AS setpoint,
           if(isfinite(tolerance) AND tolerance > 0, tolerance, 0.5) AS tolerance
    FROM profile_versions WHERE (changed_at = replaced_at) IS NOT TRUE
), changes AS (
    SELECT * FROM bands
    QUALIFY [setpoint, tolerance] IS DISTINCT FROM lag([setpoint, tolerance]) OVER (PARTITION BY device_id ORDER BY step)
)
SELECT device_id, row_number() OVER w AS period_no, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
       setpoint, tolerance
FROM changes WINDOW w AS (PARTITION BY device_id ORDER BY step)
