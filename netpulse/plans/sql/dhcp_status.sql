WITH
-- include: _accepted_pushes
, pools AS (
    SELECT a.router_id, r.customer_id, r.identity_name AS router, a.time, a.push_id,
           e ->> '$.pool_name' AS pool, (e ->> '$.total_addresses')::INT AS total, (e ->> '$.active_leases')::INT AS used
    FROM accepted a JOIN routers r USING (router_id), unnest(json_extract(a.j, '$.dhcp_pools[*]')) AS t(e)
    WHERE r.customer_id IS NOT NULL
      AND a.time > TIMESTAMPTZ '2024-03-05 00:00:00+00' AND a.time <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
),
l AS (SELECT router_id, pool, arg_max(p, (time, push_id)) AS p FROM pools p GROUP BY router_id, pool),
v AS (
    SELECT p.customer_id, router_id, p.router, pool, p.total, p.used,
           CASE WHEN p.total > 0 THEN round(100.0 * p.used / p.total, 1) ELSE 0.0 END AS pct
    FROM l
)
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY pct DESC NULLS LAST, router, pool)::INTEGER AS position FROM v
