WITH
-- include: _accepted_pushes
, ifs AS (
    SELECT a.router_id, r.customer_id, r.identity_name AS router, a.time, a.push_id, e ->> '$.interface' AS interface,
           (e -> '$.running')::BOOLEAN AS running, (e -> '$.disabled')::BOOLEAN AS disabled,
           (e ->> '$.rx_fcs_error')::BIGINT AS rx_fcs_error, (e ->> '$.rx_too_short')::BIGINT AS rx_too_short,
           (e ->> '$.rx_too_long')::BIGINT AS rx_too_long, (e ->> '$.rx_overflow')::BIGINT AS rx_overflow,
           (e ->> '$.tx_collision')::BIGINT AS tx_collision, (e ->> '$.tx_late_collision')::BIGINT AS tx_late_collision
    FROM accepted a JOIN routers r USING (router_id), unnest(json_extract(a.j, '$.interfaces[*]')) AS t(e)
    WHERE r.customer_id IS NOT NULL
      AND a.time > TIMESTAMPTZ '2024-03-05 22:00:00+00' AND a.time <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
),
l AS (SELECT router_id, interface, arg_max(i, (time, push_id)) AS i FROM ifs i GROUP BY router_id, interface),
known AS (
    SELECT DISTINCT router_id, interface_name FROM (
        SELECT a.router_id, e ->> '$.interface' AS interface_name
        FROM accepted a, unnest(json_extract(a.j, '$.uplinks[*]')) AS t(e)
        WHERE a.time > TIMESTAMPTZ '2024-03-05 00:00:00+00' AND a.time <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
        UNION ALL SELECT router_id, wan_interface FROM routers
        UNION ALL SELECT router_id, wan_interface_backup FROM routers
    ) WHERE interface_name IS NOT NULL
),
v AS (
    SELECT i.customer_id, i.router, interface,
           coalesce(i.rx_fcs_error, 0) + coalesce(i.rx_too_short, 0) + coalesce(i.rx_too_long, 0)
             + coalesce(i.rx_overflow, 0) + coalesce(i.tx_collision, 0) + coalesce(i.tx_late_collision, 0) AS errors,
           NOT coalesce(i.running, false) AND NOT coalesce(i.disabled, false) AS down,
           coalesce(i.disabled, false) AS is_disabled,
           k.router_id IS NOT NULL AS uplink,
           concat_ws(', ',
               CASE WHEN coalesce(i.rx_fcs_error, 0) <> 0 THEN 'rx fcs error: ' || i.rx_fcs_error END,
               CASE WHEN coalesce(i.rx_too_short, 0) <> 0 THEN 'rx too short: ' || i.rx_too_short END,
               CASE WHEN coalesce(i.rx_too_long, 0) <> 0 THEN 'rx too long: ' || i.rx_too_long END,
               CASE WHEN coalesce(i.rx_overflow, 0) <> 0 THEN 'rx overflow: ' || i.rx_overflow END,
               CASE WHEN coalesce(i.tx_collision, 0) <> 0 THEN 'tx collision: ' || i.tx_collision END,
               CASE WHEN coalesce(i.tx_late_collision, 0) <> 0 THEN 'tx late collision: ' || i.tx_late_collision END) AS detail
    FROM l LEFT JOIN known k ON k.router_id = l.router_id AND k.interface_name = l.interface
)
SELECT customer_id, router, interface,
       CASE WHEN down THEN 'down' WHEN is_disabled THEN 'disabled' ELSE 'up' END AS state,
       uplink, errors, detail,
       row_number() OVER (PARTITION BY customer_id ORDER BY errors DESC, router, interface)::INTEGER AS position
FROM v WHERE errors > 0 OR (down AND uplink)
