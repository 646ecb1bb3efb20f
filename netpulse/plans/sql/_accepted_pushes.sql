pushes AS (
    SELECT push_id, any_value(received_at) AS time, any_value("authorization") AS auth, any_value(body) AS body
    FROM router_pushes WHERE endpoint = 'metrics' GROUP BY push_id
),
parsed AS (
    SELECT push_id, time, auth, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM pushes
),
typed AS (
    SELECT *,
        coalesce(json_type(j) = 'OBJECT', false) AS is_obj
    FROM parsed
),
checked AS (
    SELECT push_id, time, auth, j,
        is_obj
        AND json_type(j, '$.router_id') = 'VARCHAR'
        AND (json_type(j, '$.rx_bytes') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(coalesce(j ->> '$.rx_bytes', ''), '-?[0-9]+') AND json_type(j, '$.rx_bytes') = 'VARCHAR')
        AND (json_type(j, '$.tx_bytes') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(coalesce(j ->> '$.tx_bytes', ''), '-?[0-9]+') AND json_type(j, '$.tx_bytes') = 'VARCHAR')
        AND json_type(j, '$.uptime') = 'VARCHAR'
        AND coalesce(list_bool_and(list_transform(json_extract(j, '$.pings[*]'),
                lambda e: coalesce(json_type(e, '$.target_name') = 'VARCHAR' AND json_type(e, '$.target_host') = 'VARCHAR', false))), true)
        AND coalesce(list_bool_and(list_transform(json_extract(j, '$.uplinks[*]'),
                lambda e: coalesce(json_type(e, '$.label') = 'VARCHAR' AND json_type(e, '$.interface') = 'VARCHAR'
                     AND json_type(e, '$.rx_bytes') IN ('BIGINT', 'UBIGINT') AND json_type(e, '$.tx_bytes') IN ('BIGINT', 'UBIGINT'), false))), true)
        AS valid
    FROM typed
),
accepted AS (
    SELECT c.push_id, c.time, r.router_id, c.j
    FROM checked c JOIN routers r ON c.auth LIKE 'Bearer %' AND substr(c.auth, 8) = r.auth_token
    WHERE c.valid
)
