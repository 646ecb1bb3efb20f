WITH
-- include: _accepted_pushes
, latest AS (
    SELECT router_id, arg_max(j, (time, push_id)) AS j FROM accepted
    WHERE time <= TIMESTAMPTZ '2024-03-06 00:00:00+00' GROUP BY 1
),
rep AS (
    SELECT router_id, j ->> '$.router_id' AS reported,
           coalesce(list_transform(json_extract(j, '$.interfaces[*]'), lambda e: e ->> '$.interface'), []) AS ifaces
    FROM latest
),
f AS (
    SELECT r.router_id, r.customer_id, p.router_id IS NOT NULL AS pushed, p.reported, p.ifaces, r.identity_name,
           r.wan_interface, r.wan_interface_backup, r.flow_enabled, r.mgmt_host
    FROM routers r LEFT JOIN rep p USING (router_id)
)
SELECT router_id, finding, customer_id FROM (
    SELECT router_id, customer_id, 'wan_missing' AS finding FROM f
    WHERE pushed AND wan_interface IS NOT NULL AND NOT list_contains(ifaces, wan_interface)
    UNION ALL
    SELECT router_id, customer_id, 'backup_missing' FROM f
    WHERE pushed AND wan_interface_backup IS NOT NULL AND NOT list_contains(ifaces, wan_interface_backup)
    UNION ALL
    SELECT router_id, customer_id, 'flow_no_wan' FROM f
    WHERE flow_enabled AND pushed AND NOT coalesce(list_contains(ifaces, wan_interface), false)
      AND NOT coalesce(list_contains(ifaces, wan_interface_backup), false)
    UNION ALL
    SELECT router_id, customer_id, 'name_whitespace' FROM f WHERE regexp_matches(identity_name, '\s')
    UNION ALL
    SELECT router_id, customer_id, 'name_drift' FROM f WHERE pushed AND reported IS DISTINCT FROM identity_name
    UNION ALL
    SELECT router_id, customer_id, 'unmanaged' FROM f WHERE mgmt_host IS NULL OR trim(mgmt_host) = ''
)
