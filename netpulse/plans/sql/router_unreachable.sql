WITH
-- include: _accepted_pushes
, counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           count(DISTINCT router_id) AS routers
    FROM accepted WHERE time >= TIMESTAMPTZ '2024-03-04 00:00:00+00' GROUP BY 1
),
stats AS (SELECT count(*) AS n, list_sort(list(routers))[floor(count(*) / 2)::BIGINT + 1] AS median FROM counts),
gaps AS (SELECT c.bucket FROM counts c, stats s WHERE s.n >= 4 AND c.routers < 0.6 * s.median),
p AS (
    SELECT a.router_id, r.customer_id, r.identity_name AS router, a.time,
           lead(a.time) OVER (PARTITION BY a.router_id ORDER BY a.time, a.push_id) AS nxt
    FROM accepted a JOIN routers r USING (router_id)
    WHERE r.customer_id IS NOT NULL AND a.time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
),
found AS (
    SELECT customer_id, router_id, router, time AS started_at, nxt AS ended_at,
           floor(epoch(nxt) - epoch(time))::BIGINT AS gap_seconds
    FROM p WHERE nxt IS NOT NULL AND epoch(nxt) - epoch(time) > 780
    UNION ALL
    SELECT customer_id, router_id, router, max(time), NULL,
           floor(epoch(TIMESTAMPTZ '2024-03-06 00:00:00+00') - epoch(max(time)))::BIGINT
    FROM p GROUP BY customer_id, router_id, router
    HAVING epoch(TIMESTAMPTZ '2024-03-06 00:00:00+00') - epoch(max(time)) > 780
)
SELECT f.customer_id, f.router_id, 'router_unreachable' AS kind, 'outage' AS severity, f.started_at, f.ended_at,
       EXISTS (SELECT 1 FROM gaps g WHERE g.bucket >= f.started_at
               AND g.bucket <= coalesce(f.ended_at, TIMESTAMPTZ '2024-03-06 00:00:00+00')) AS monitoring_gap,
       f.router, f.gap_seconds
FROM found f
