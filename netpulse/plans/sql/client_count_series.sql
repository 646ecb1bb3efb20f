WITH
-- include: _wifi_clients
, agg AS (
    SELECT s.customer_id, time_bucket(INTERVAL 5 MINUTE, c.time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           count(DISTINCT client_mac) AS clients
    FROM client_rows c JOIN sites s USING (site_id)
    WHERE c.time BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY ALL
),
grid AS (
    SELECT c.customer_id, g.bucket FROM (SELECT DISTINCT customer_id FROM agg) c,
        (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-03-05 23:55:00+00', INTERVAL 5 MINUTE)) AS bucket) g
)
SELECT coalesce(g.customer_id, a.customer_id) AS customer_id, coalesce(g.bucket, a.bucket) AS bucket, a.clients
FROM grid g FULL OUTER JOIN agg a ON g.customer_id = a.customer_id AND g.bucket = a.bucket
