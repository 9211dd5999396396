WITH RECURSIVE calls AS MATERIALIZED (${service_call_graph}),
chains AS (
    SELECT callee AS service, caller AS dependent, 1 AS hops FROM calls
    UNION
    SELECT chains.service, calls.caller, hops + 1
    FROM chains JOIN calls ON calls.callee = chains.dependent
    WHERE hops < (SELECT count(DISTINCT caller) FROM calls)
)
SELECT service, dependent, min(hops) AS hops
FROM chains
WHERE service <> dependent
GROUP BY ALL
