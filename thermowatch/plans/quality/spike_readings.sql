-- uses: clean_readings
SELECT device_id, t, temperature, median(temperature) OVER w AS local_median, temperature - local_median AS deviation
FROM clean_readings WINDOW w AS (PARTITION BY device_id ORDER BY t ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER w = 5 AND max(t) OVER w - min(t) OVER w <= 600 AND abs(deviation) > 1
