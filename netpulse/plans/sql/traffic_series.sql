WITH
-- include: _accepted_pushes
, uplinks AS (
    SELECT a.push_id, a.time, a.router_id, r.customer_id,
           u ->> '$.label' AS label, (u ->> '$.rx_bytes')::BIGINT AS rx, (u ->> '$.tx_bytes')::BIGINT AS tx
    FROM accepted a JOIN routers r USING (router_id), unnest(json_extract(a.j, '$.uplinks[*]')) AS t(u)
    WHERE r.customer_id IS NOT NULL
      AND a.time BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-06 00:00:00+00'
),
lagged AS (
    SELECT *, lag(rx) OVER w AS prx, lag(tx) OVER w AS ptx,
           (epoch_us(time) - epoch_us(lag(time) OVER w)) / 1e6 AS secs
    FROM uplinks WINDOW w AS (PARTITION BY router_id, label ORDER BY time, push_id)
),
rates AS (
    SELECT customer_id, time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           CASE WHEN prx IS NOT NULL AND secs > 0 THEN greatest(rx - prx, 0) * 8.0 / secs END AS rx_rate,
           CASE WHEN ptx IS NOT NULL AND secs > 0 THEN greatest(tx - ptx, 0) * 8.0 / secs END AS tx_rate
    FROM lagged
),
agg AS (
    SELECT customer_id, bucket, sum(rx_rate) AS download_bps, sum(tx_rate) AS upload_bps FROM rates GROUP BY ALL
),
grid AS (
    SELECT c.customer_id, g.bucket
    FROM (SELECT DISTINCT customer_id FROM agg) c,
         (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-03-05 23:55:00+00', INTERVAL 5 MINUTE)) AS bucket) g
)
SELECT coalesce(g.customer_id, a.customer_id) AS customer_id, coalesce(g.bucket, a.bucket) AS bucket,
       a.download_bps, a.upload_bps
FROM grid g FULL OUTER JOIN agg a ON g.customer_id = a.customer_id AND g.bucket = a.bucket
