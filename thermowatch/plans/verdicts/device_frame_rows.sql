-- Each stored reading, once for every full frame of five readings of its device that holds it.
-- uses: timed_readings
WITH numbered AS (
    SELECT device_id, t, if(isnan(temperature), NULL, temperature) AS temperature,
           row_number() OVER (PARTITION BY device_id ORDER BY t, reading_id) - 1 AS row_no
    FROM timed_readings
)
SELECT numbered.*, row_no + ahead AS position, min(t) OVER frame AS t0
FROM numbered, unnest([0, 1, 2, 3, 4]) AS steps(ahead)
WINDOW frame AS (PARTITION BY device_id, row_no + ahead)
QUALIFY count(*) OVER frame = 5
