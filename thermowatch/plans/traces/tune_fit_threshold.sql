-- uses: trace_verdicts
WITH limits AS (
    SELECT range::INTEGER AS limit_tenths FROM range(1, 51)
), flags AS (
    SELECT limit_tenths, scenario = 'switched_off' AS positive,
           EXISTS (SELECT 1 FROM trace_verdicts v
                   WHERE v.trace_id = l.trace_id AND NOT in_band AND own_sse < limit_tenths / 10) AS flagged
    FROM trace_labels l, limits WHERE scenario IS NOT NULL AND trace_id IN (SELECT trace_id FROM trace_files)
), scores AS (
    SELECT limit_tenths, count(*) FILTER (positive AND flagged) AS hits,
           count(*) FILTER (NOT positive AND flagged) AS false_alarms,
           count(*) FILTER (positive AND NOT flagged) AS misses,
           coalesce(2 * hits / nullif(2 * hits + false_alarms + misses, 0), 0) AS f1
    FROM limits LEFT JOIN flags USING (limit_tenths) GROUP BY limit_tenths
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, limit_tenths) = 1 AS chosen FROM scores
