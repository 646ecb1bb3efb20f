WITH
-- include: _accepted_pushes
, roll AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket, router_id,
           avg((j ->> '$.cpu_load_pct')::DOUBLE) AS cpu, avg((j ->> '$.ram_used_bytes')::DOUBLE) AS ram_used,
           avg((j ->> '$.ram_total_bytes')::DOUBLE) AS ram_total, avg((j ->> '$.disk_used_bytes')::DOUBLE) AS disk_used,
           avg((j ->> '$.disk_total_bytes')::DOUBLE) AS disk_total
    FROM accepted GROUP BY ALL
),
agg AS (
    SELECT r.customer_id, r.identity_name AS router, bucket, avg(cpu) AS cpu,
           avg(CASE WHEN ram_total > 0 THEN 100.0 * ram_used / ram_total END) AS ram_pct,
           avg(CASE WHEN disk_total > 0 THEN 100.0 * disk_used / disk_total END) AS disk_pct
    FROM roll JOIN routers r USING (router_id)
    WHERE r.customer_id IS NOT NULL
      AND bucket BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY ALL
),
grid AS (
    SELECT c.customer_id, c.router, g.bucket FROM (SELECT DISTINCT customer_id, router FROM agg) c,
        (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-03-05 23:55:00+00', INTERVAL 5 MINUTE)) AS bucket) g
)
SELECT coalesce(g.customer_id, a.customer_id) AS customer_id, coalesce(g.router, a.router) AS router,
       coalesce(g.bucket, a.bucket) AS bucket, a.cpu, a.ram_pct, a.disk_pct
FROM grid g FULL OUTER JOIN agg a ON g.customer_id = a.customer_id AND g.router = a.router AND g.bucket = a.bucket
