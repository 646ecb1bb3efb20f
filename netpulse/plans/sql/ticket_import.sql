WITH t AS (
    SELECT post_id, customer_id, trim(ticket_no) AS ticket_no, tanggal,
           nullif(trim(description), '') AS description, nullif(trim(action), '') AS action,
           trim(coalesce(mttr, '')) AS m, coalesce(nullif(trim(status), ''), 'closed') AS status
    FROM form_posts WHERE form = 'ticket'
),
d AS (
    SELECT *, try_strptime(tanggal, '%Y-%m-%d')::DATE AS day, string_split(m, ':') AS parts FROM t
)
SELECT post_id, customer_id, ticket_no, day AS tanggal, description, action,
       CASE WHEN m = '' OR NOT list_bool_and(list_transform(parts, lambda p: regexp_full_match(trim(p), '[-+]?[0-9]+'))) THEN NULL
            WHEN len(parts) = 3 THEN parts[1]::INT * 3600 + parts[2]::INT * 60 + parts[3]::INT
            WHEN len(parts) = 2 THEN parts[1]::INT * 60 + parts[2]::INT
            WHEN len(parts) = 1 THEN parts[1]::INT * 60 END AS mttr_seconds,
       status
FROM d
WHERE regexp_full_match(coalesce(tanggal, ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND day IS NOT NULL
  AND coalesce(ticket_no, '') <> ''
