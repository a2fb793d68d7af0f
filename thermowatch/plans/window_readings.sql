-- Each reading with a temperature, once for each of the five windows that hold it.
-- uses: timed_readings
SELECT timed_readings.*, (floor(t / 60)::BIGINT - back) * 60 AS window_start, window_start + 300 AS window_end
FROM timed_readings, unnest([0, 1, 2, 3, 4]) AS steps(back)
WHERE temperature IS NOT NULL
