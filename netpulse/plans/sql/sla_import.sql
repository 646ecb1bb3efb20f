WITH s AS (
    SELECT post_id, received_at, customer_id, month, trim(service_id) AS service_id, trim(service_name) AS service_name,
           CASE WHEN node_count IS NULL THEN 1 WHEN regexp_full_match(trim(node_count), '[-+]?[0-9]+') THEN trim(node_count)::INT END AS node_count,
           CASE WHEN regexp_full_match(trim(sla_pct), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN trim(sla_pct)::DOUBLE END AS pct
    FROM form_posts WHERE form = 'sla_service'
),
ok AS (
    SELECT *, make_date(split_part(month, '-', 1)::INT, split_part(month, '-', 2)::INT, 1) AS m
    FROM s
    WHERE regexp_full_match(coalesce(month, ''), '[0-9]{4}-(1[0-2]|0[1-9]|[1-9])')
      AND coalesce(service_id, '') <> '' AND pct BETWEEN 0 AND 100 AND node_count IS NOT NULL
)
SELECT customer_id, m AS month, service_id, arg_max(service_name, (received_at, post_id)) AS service_name,
       arg_max(node_count, (received_at, post_id)) AS node_count,
       round(arg_max(pct, (received_at, post_id))::DECIMAL(20, 10), 3)::DECIMAL(6, 3) AS sla_pct
FROM ok GROUP BY customer_id, m, service_id
