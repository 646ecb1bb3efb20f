WITH
-- include: _flows
, uh AS (
    SELECT exporter_ip, date_trunc('hour', ts) AS hour, CASE WHEN s_priv THEN src ELSE dst END AS internal_ip,
           sum(bytes) AS bytes
    FROM flows WHERE s_priv <> d_priv GROUP BY ALL
),
sums AS (
    SELECT m.customer_id, internal_ip, sum(bytes)::BIGINT AS bytes
    FROM uh JOIN exporter_map m USING (exporter_ip)
    WHERE m.customer_id IS NOT NULL AND hour >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND hour < TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY bytes DESC, internal_ip) AS position FROM sums
)
SELECT customer_id, internal_ip, bytes,
       CASE WHEN bytes < 1024 THEN printf('%.0f B', bytes::DOUBLE)
            WHEN bytes < 1024 ^ 2 THEN printf('%.0f KiB', bytes / 1024.0)
            WHEN bytes < 1024 ^ 3 THEN printf('%.2f MiB', bytes / 1024.0 ^ 2)
            WHEN bytes < 1024 ^ 4 THEN printf('%.2f GiB', bytes / 1024.0 ^ 3)
            WHEN bytes < 1024 ^ 5 THEN printf('%.2f TiB', bytes / 1024.0 ^ 4)
            ELSE printf('%.2f PiB', bytes / 1024.0 ^ 5) END AS bytes_human,
       position::INTEGER AS position
FROM ranked WHERE position <= 15
