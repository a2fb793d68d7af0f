-- Counts every held second one by one.
-- uses: banded_readings
WITH seconds AS (
    SELECT device_id, side, unnest(range(t, least(next_t, t + 300))) AS held
    FROM (SELECT *, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS next_t FROM banded_readings)
    WHERE next_t IS NOT NULL
)
SELECT device_id, DATE '1970-01-01' + floor(held / 86400)::INTEGER AS utc_day,
       count(*) FILTER (side = 'low') AS seconds_low, count(*) FILTER (side = 'inside') AS seconds_in_band,
       count(*) FILTER (side = 'high') AS seconds_high, seconds_in_band / count(*) AS in_band_share
FROM seconds GROUP BY 1, 2
