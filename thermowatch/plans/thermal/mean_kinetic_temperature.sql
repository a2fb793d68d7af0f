-- Counts every held second one by one.
-- uses: clean_readings
WITH neighboured AS (
    SELECT *, lead(t) OVER w AS next_t, nullif(if(t - lag(t) OVER w <= 300, lag(temperature) OVER w, NULL), 85) AS earlier,
           nullif(if(lead(t) OVER w - t <= 300, lead(temperature) OVER w, NULL), 85) AS later
    FROM clean_readings WINDOW w AS (PARTITION BY device_id ORDER BY t)
), seconds AS (
    SELECT device_id, t, temperature, unnest(range(t, least(next_t, t + 300))) AS held,
           temperature <> 85 AND coalesce(temperature BETWEEN least(earlier, later) - 2 AND greatest(earlier, later) + 2, true) AS real
    FROM neighboured WHERE next_t IS NOT NULL
)
SELECT device_id, DATE '1970-01-01' + floor(held / 86400)::INTEGER AS utc_day, count(*) FILTER (real) AS seconds_covered,
       count(*) FILTER (NOT real AND held = t) AS readings_left_out, avg(temperature) FILTER (real) AS mean_temp,
       -10000 / ln(avg(exp(-10000 / (temperature + 273.15))) FILTER (real)) - 273.15 AS kinetic_temp
FROM seconds GROUP BY 1, 2
