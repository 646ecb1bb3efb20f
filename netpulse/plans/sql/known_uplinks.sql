WITH
-- include: _accepted_pushes
, reported AS (
    SELECT DISTINCT a.router_id, e ->> '$.interface' AS interface_name
    FROM accepted a, unnest(json_extract(a.j, '$.uplinks[*]')) AS t(e)
    WHERE a.time > TIMESTAMPTZ '2024-03-05 00:00:00+00' AND a.time <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
)
SELECT DISTINCT r.customer_id, u.router_id, u.interface_name FROM (
    SELECT * FROM reported
    UNION ALL SELECT router_id, wan_interface FROM routers
    UNION ALL SELECT router_id, wan_interface_backup FROM routers
) u JOIN routers r USING (router_id)
WHERE r.customer_id IS NOT NULL AND u.interface_name IS NOT NULL
