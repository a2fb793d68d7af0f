-- The lines of every trace file with the right header; `t` is null unless the line is accepted.
WITH split AS (
    SELECT trace_id, device_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM trace_files
), numbered AS (
    SELECT trace_id, device_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM split WHERE lines[1] = 'timestamp,sensor1value'
)
SELECT *,
       if(regexp_full_match(line, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z,([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan))?')
          AND line NOT LIKE '0000%', epoch(try_cast(line[:19] AS TIMESTAMP))::BIGINT, NULL) AS t,
       nullif(try_cast(line[22:] AS DOUBLE), 'NaN'::DOUBLE) AS temperature
FROM numbered
