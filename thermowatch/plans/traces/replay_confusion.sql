-- uses: trace_verdicts
WITH outcomes AS (
    SELECT trace_id,
           CASE WHEN count(verdict) = 0 THEN 'no_frames' WHEN bool_or(verdict = 'turned_off') THEN 'turned_off'
                WHEN bool_or(verdict = 'inconclusive') THEN 'inconclusive' ELSE 'quiet' END AS outcome
    FROM trace_files LEFT JOIN trace_verdicts USING (trace_id) GROUP BY trace_id
), cells AS (
    SELECT coalesce(scenario, '(none)') AS scenario, outcome, count(*) AS traces
    FROM outcomes LEFT JOIN trace_labels USING (trace_id) GROUP BY 1, 2
)
SELECT *, traces / sum(traces) OVER (PARTITION BY scenario) AS scenario_share FROM cells
