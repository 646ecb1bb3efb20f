WITH
-- include: _accepted_pushes
, counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           count(DISTINCT router_id) AS routers
    FROM accepted WHERE time >= TIMESTAMPTZ '2024-03-04 00:00:00+00' GROUP BY 1
),
stats AS (SELECT count(*) AS n, list_sort(list(routers))[floor(count(*) / 2)::BIGINT + 1] AS median FROM counts),
gaps AS (SELECT c.bucket FROM counts c, stats s WHERE s.n >= 4 AND c.routers < 0.6 * s.median),
b AS (
    SELECT a.router_id, r.customer_id, r.identity_name AS router,
           time_bucket(INTERVAL 5 MINUTE, a.time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           max(100.0 * (a.j ->> '$.conntrack_count')::BIGINT / (a.j ->> '$.conntrack_max')::BIGINT) AS pct
    FROM accepted a JOIN routers r USING (router_id)
    WHERE r.customer_id IS NOT NULL AND a.time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
      AND (a.j ->> '$.conntrack_max')::BIGINT > 0
    GROUP BY ALL
),
f AS (
    SELECT *, coalesce(pct, 0) >= 95 AS flagged,
           sum(CASE WHEN coalesce(pct, 0) >= 95 THEN 0 ELSE 1 END) OVER (PARTITION BY router_id ORDER BY bucket) AS island,
           lead(bucket) OVER (PARTITION BY router_id ORDER BY bucket) AS nxt
    FROM b
),
runs AS (
    SELECT customer_id, router_id, router, min(bucket) AS started_at, arg_max(nxt, bucket) AS ended_at,
           count(*) AS n, round(max(coalesce(pct, 0)), 1) AS peak_pct
    FROM f WHERE flagged GROUP BY customer_id, router_id, router, island HAVING count(*) >= 2
)
SELECT customer_id, router_id, 'conntrack_full' AS kind, 'degraded' AS severity, started_at, ended_at,
       EXISTS (SELECT 1 FROM gaps g WHERE g.bucket >= started_at
               AND g.bucket <= coalesce(ended_at, TIMESTAMPTZ '2024-03-06 00:00:00+00')) AS monitoring_gap,
       router, peak_pct
FROM runs
