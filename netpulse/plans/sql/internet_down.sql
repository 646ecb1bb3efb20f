WITH
-- include: _accepted_pushes
,
-- include: _gaps
, pings AS (
    SELECT a.router_id, r.customer_id, r.identity_name AS router,
           time_bucket(INTERVAL 5 MINUTE, a.time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           p ->> '$.target_name' AS target, (p ->> '$.rtt_avg_ms')::DOUBLE AS rtt, (p ->> '$.packet_loss_pct')::DOUBLE AS loss
    FROM accepted a JOIN routers r USING (router_id), unnest(json_extract(a.j, '$.pings[*]')) AS t(p)
    WHERE r.customer_id IS NOT NULL AND a.time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
),
b AS (
    SELECT router_id, customer_id, router, bucket,
           count(*) >= 2 AND count(*) FILTER (WHERE loss >= 99) = count(*) AS flagged,
           list_sort(list_distinct(list(target))) AS targets
    FROM pings WHERE NOT (rtt = 0 AND loss = 100) GROUP BY ALL
),
f AS (
    SELECT *, sum(CASE WHEN flagged THEN 0 ELSE 1 END) OVER (PARTITION BY router_id ORDER BY bucket) AS island,
           lead(bucket) OVER (PARTITION BY router_id ORDER BY bucket) AS nxt
    FROM b
),
runs AS (
    SELECT customer_id, router_id, router, min(bucket) AS started_at, arg_max(nxt, bucket) AS ended_at,
           count(*)::INTEGER AS buckets, arg_max(targets, bucket) AS targets
    FROM f WHERE flagged GROUP BY customer_id, router_id, router, island HAVING count(*) >= 2
)
SELECT customer_id, router_id, 'internet_down' AS kind, 'outage' AS severity, started_at, ended_at,
       EXISTS (SELECT 1 FROM gaps g WHERE g.bucket >= started_at
               AND g.bucket <= coalesce(ended_at, TIMESTAMPTZ '2024-03-06 00:00:00+00')) AS monitoring_gap,
       router, targets, buckets
FROM runs
