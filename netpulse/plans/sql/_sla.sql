sla AS (
    SELECT customer_id, month, service_id, node_count, sla_pct FROM (
        WITH s AS (
            SELECT post_id, received_at, customer_id, month, trim(service_id) AS service_id,
                   CASE WHEN node_count IS NULL THEN 1 WHEN regexp_full_match(trim(node_count), '[-+]?[0-9]+') THEN trim(node_count)::INT END AS node_count,
                   CASE WHEN regexp_full_match(trim(sla_pct), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN trim(sla_pct)::DOUBLE END AS pct
            FROM form_posts WHERE form = 'sla_service'
        ),
        ok AS (
            SELECT *, make_date(split_part(month, '-', 1)::INT, split_part(month, '-', 2)::INT, 1) AS m FROM s
            WHERE regexp_full_match(coalesce(month, ''), '[0-9]{4}-(1[0-2]|0[1-9]|[1-9])')
              AND coalesce(service_id, '') <> '' AND pct BETWEEN 0 AND 100 AND node_count IS NOT NULL
        )
        SELECT customer_id, m AS month, service_id, arg_max(node_count, (received_at, post_id)) AS node_count,
               round(arg_max(pct, (received_at, post_id))::DECIMAL(20, 10), 3)::DECIMAL(6, 3) AS sla_pct
        FROM ok GROUP BY customer_id, m, service_id
    )
),
tickets AS (
    SELECT post_id, customer_id, trim(ticket_no) AS ticket_no, try_strptime(tanggal, '%Y-%m-%d')::DATE AS tanggal,
           nullif(trim(description), '') AS description, nullif(trim(action), '') AS action,
           coalesce(nullif(trim(status), ''), 'closed') AS status,
           CASE WHEN trim(coalesce(mttr, '')) = '' OR NOT list_bool_and(list_transform(string_split(trim(mttr), ':'), lambda p: regexp_full_match(trim(p), '[-+]?[0-9]+'))) THEN NULL
                WHEN len(string_split(trim(mttr), ':')) = 3 THEN string_split(trim(mttr), ':')[1]::INT * 3600 + string_split(trim(mttr), ':')[2]::INT * 60 + string_split(trim(mttr), ':')[3]::INT
                WHEN len(string_split(trim(mttr), ':')) = 2 THEN string_split(trim(mttr), ':')[1]::INT * 60 + string_split(trim(mttr), ':')[2]::INT
                WHEN len(string_split(trim(mttr), ':')) = 1 THEN string_split(trim(mttr), ':')[1]::INT * 60 END AS mttr_seconds
    FROM form_posts
    WHERE form = 'ticket' AND regexp_full_match(coalesce(tanggal, ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND try_strptime(tanggal, '%Y-%m-%d') IS NOT NULL AND coalesce(trim(ticket_no), '') <> ''
)
