WITH
-- include: _accepted_pushes
, cores AS (
    SELECT r.customer_id, a.router_id, c ->> '$.core' AS core,
           time_bucket(INTERVAL 5 MINUTE, a.time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           (c ->> '$.load_pct')::DOUBLE AS load_pct
    FROM accepted a JOIN routers r USING (router_id), unnest(json_extract(a.j, '$.cpu_cores[*]')) AS t(c)
    WHERE r.customer_id IS NOT NULL
      AND a.time BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-06 00:00:00+00'
),
agg AS (SELECT customer_id, router_id, core, bucket, avg(load_pct) AS load FROM cores GROUP BY ALL),
peak AS (SELECT customer_id, router_id, core, max(load) AS peak FROM agg GROUP BY customer_id, router_id, core),
peaks AS (
    SELECT customer_id, router_id, core,
           row_number() OVER (PARTITION BY customer_id ORDER BY peak DESC NULLS LAST, router_id, core) AS rk
    FROM peak
),
kept AS (SELECT customer_id, router_id, core FROM peaks WHERE rk <= 12),
grid AS (
    SELECT k.*, g.bucket FROM kept k,
        (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-03-05 23:55:00+00', INTERVAL 5 MINUTE)) AS bucket) g
)
SELECT coalesce(g.customer_id, a.customer_id) AS customer_id, coalesce(g.router_id, a.router_id) AS router_id,
       coalesce(g.core, a.core) AS core, coalesce(g.bucket, a.bucket) AS bucket, a.load
FROM grid g FULL OUTER JOIN (SELECT a.* FROM agg a JOIN kept USING (customer_id, router_id, core)) a
  ON g.customer_id = a.customer_id AND g.router_id = a.router_id AND g.core = a.core AND g.bucket = a.bucket
