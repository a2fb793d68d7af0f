-- uses: episode_verdicts
WITH RECURSIVE onsets AS MATERIALIZED (
    SELECT DISTINCT site, device_id, onset FROM episode_verdicts JOIN devices USING (device_id) WHERE kind = 'incubator'
), links AS MATERIALIZED (
    SELECT DISTINCT site, a.device_id, b.device_id AS other FROM onsets a JOIN onsets b USING (site)
    WHERE a.device_id <> b.device_id AND abs(a.onset - b.onset) <= 120
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.site, r.device_id, links.other FROM reachable r JOIN links ON links.device_id = r.other
)
SELECT device_id, site, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
