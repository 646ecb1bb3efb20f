WITH
-- include: _accepted_pushes
, agg AS (
    SELECT r.customer_id, a.router_id, time_bucket(INTERVAL 5 MINUTE, a.time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           avg(100.0 * (a.j ->> '$.conntrack_count')::BIGINT / (a.j ->> '$.conntrack_max')::BIGINT) AS fill_pct
    FROM accepted a JOIN routers r USING (router_id)
    WHERE r.customer_id IS NOT NULL AND (a.j ->> '$.conntrack_max')::BIGINT > 0 AND (a.j ->> '$.conntrack_count') IS NOT NULL
      AND a.time BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY ALL
),
grid AS (
    SELECT c.customer_id, c.router_id, g.bucket FROM (SELECT DISTINCT customer_id, router_id FROM agg) c,
        (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-03-05 23:55:00+00', INTERVAL 5 MINUTE)) AS bucket) g
)
SELECT coalesce(g.customer_id, a.customer_id) AS customer_id, coalesce(g.router_id, a.router_id) AS router_id,
       coalesce(g.bucket, a.bucket) AS bucket, a.fill_pct
FROM grid g FULL OUTER JOIN agg a ON g.router_id = a.router_id AND g.bucket = a.bucket
