WITH
-- include: _accepted_pushes
, fw AS (
    SELECT push_id, any_value(received_at) AS time, any_value("authorization") AS auth, any_value(body) AS body
    FROM router_pushes WHERE endpoint = 'firmware' GROUP BY push_id
),
fw_ok AS (
    SELECT f.push_id, f.time, r.router_id, f.body::JSON ->> '$.board_name' AS board, f.body::JSON ->> '$.architecture' AS arch
    FROM fw f JOIN routers r ON f.auth LIKE 'Bearer %' AND substr(f.auth, 8) = r.auth_token
    WHERE json_valid(f.body) AND json_type(f.body::JSON, '$.router_id') = 'VARCHAR'
      AND json_type(f.body::JSON, '$.routeros_version') = 'VARCHAR' AND json_type(f.body::JSON, '$.current_firmware') = 'VARCHAR'
      AND f.time <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
),
lf AS (SELECT router_id, arg_max(board, (time, push_id)) AS board, arg_max(arch, (time, push_id)) AS arch FROM fw_ok GROUP BY 1),
lm AS (
    SELECT router_id, arg_max(j ->> '$.uptime', (time, push_id)) AS uptime, max(time) AS last_seen
    FROM accepted WHERE time <= TIMESTAMPTZ '2024-03-06 00:00:00+00' GROUP BY 1
)
SELECT customer_id, 'site' AS kind, site_id AS entity_id, coalesce(nullif(site_desc, ''), site_name) AS name,
       NULL::VARCHAR AS board, NULL::VARCHAR AS arch, NULL::VARCHAR AS uptime, NULL::TIMESTAMPTZ AS last_seen
FROM sites WHERE customer_id IS NOT NULL
UNION ALL
SELECT r.customer_id, 'router', r.router_id, r.identity_name, lf.board, lf.arch, lm.uptime, lm.last_seen
FROM routers r LEFT JOIN lf USING (router_id) LEFT JOIN lm USING (router_id)
WHERE r.customer_id IS NOT NULL
