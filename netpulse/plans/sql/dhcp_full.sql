WITH
-- include: _accepted_pushes
,
-- include: _gaps
, pools AS (
    SELECT a.router_id, r.customer_id, r.identity_name AS router, e ->> '$.pool_name' AS pool,
           time_bucket(INTERVAL 5 MINUTE, a.time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           CASE WHEN (e ->> '$.total_addresses')::INT > 0
                THEN round_even(100.0 * (e ->> '$.active_leases')::INT / (e ->> '$.total_addresses')::INT, 1) ELSE 0.0 END AS util
    FROM accepted a JOIN routers r USING (router_id), unnest(json_extract(a.j, '$.dhcp_pools[*]')) AS t(e)
    WHERE r.customer_id IS NOT NULL AND a.time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
),
b AS (SELECT router_id, customer_id, router, pool, bucket, max(util) AS pct FROM pools GROUP BY ALL),
f AS (
    SELECT *, coalesce(pct, 0) >= 99 AS flagged,
           sum(CASE WHEN coalesce(pct, 0) >= 99 THEN 0 ELSE 1 END) OVER (PARTITION BY router_id, pool ORDER BY bucket) AS island,
           lead(bucket) OVER (PARTITION BY router_id, pool ORDER BY bucket) AS nxt
    FROM b
),
runs AS (
    SELECT customer_id, router_id, router, pool, min(bucket) AS started_at, arg_max(nxt, bucket) AS ended_at,
           max(coalesce(pct, 0)) AS peak_pct
    FROM f WHERE flagged GROUP BY customer_id, router_id, router, pool, island HAVING count(*) >= 2
)
SELECT customer_id, router_id, 'dhcp_full' AS kind, 'degraded' AS severity, started_at, ended_at,
       EXISTS (SELECT 1 FROM gaps g WHERE g.bucket >= started_at
               AND g.bucket <= coalesce(ended_at, TIMESTAMPTZ '2024-03-06 00:00:00+00')) AS monitoring_gap,
       router, pool, peak_pct
FROM runs
