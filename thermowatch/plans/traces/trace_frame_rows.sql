-- Each row of a trace, once for every full frame of five rows that holds it.
-- uses: trace_rows
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY line_no) - 1 AS row_no FROM trace_rows
)
SELECT numbered.*, row_no + ahead AS position, arg_min(t, row_no) OVER frame AS t0
FROM numbered, unnest([0, 1, 2, 3, 4]) AS steps(ahead)
WINDOW frame AS (PARTITION BY trace_id, row_no + ahead)
QUALIFY count(*) OVER frame = 5
