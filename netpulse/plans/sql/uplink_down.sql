WITH
-- include: _accepted_pushes
,
-- include: _gaps
, known AS (
    SELECT DISTINCT router_id, interface_name FROM (
        SELECT a.router_id, e ->> '$.interface' AS interface_name
        FROM accepted a, unnest(json_extract(a.j, '$.uplinks[*]')) AS t(e)
        WHERE a.time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
        UNION ALL SELECT router_id, wan_interface FROM routers
        UNION ALL SELECT router_id, wan_interface_backup FROM routers
    ) WHERE interface_name IS NOT NULL
),
ifs AS (
    SELECT a.router_id, r.customer_id, r.identity_name AS router, e ->> '$.interface' AS interface_name,
           time_bucket(INTERVAL 5 MINUTE, a.time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           (e -> '$.running')::BOOLEAN AS running, (e -> '$.disabled')::BOOLEAN AS disabled
    FROM accepted a JOIN routers r USING (router_id), unnest(json_extract(a.j, '$.interfaces[*]')) AS t(e)
    WHERE r.customer_id IS NOT NULL AND a.time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
),
b AS (
    SELECT i.router_id, customer_id, router, i.interface_name, bucket,
           coalesce(bool_and(NOT running AND NOT disabled), false) AS flagged
    FROM ifs i JOIN known k ON k.router_id = i.router_id AND k.interface_name = i.interface_name
    GROUP BY ALL
),
f AS (
    SELECT *, sum(CASE WHEN flagged THEN 0 ELSE 1 END) OVER (PARTITION BY router_id, interface_name ORDER BY bucket) AS island,
           lead(bucket) OVER (PARTITION BY router_id, interface_name ORDER BY bucket) AS nxt
    FROM b
),
runs AS (
    SELECT customer_id, router_id, router, interface_name, min(bucket) AS started_at, arg_max(nxt, bucket) AS ended_at
    FROM f WHERE flagged GROUP BY customer_id, router_id, router, interface_name, island HAVING count(*) >= 2
)
SELECT customer_id, router_id, 'uplink_down' AS kind, 'degraded' AS severity, started_at, ended_at,
       EXISTS (SELECT 1 FROM gaps g WHERE g.bucket >= started_at
               AND g.bucket <= coalesce(ended_at, TIMESTAMPTZ '2024-03-06 00:00:00+00')) AS monitoring_gap,
       router, interface_name AS interface
FROM runs
