WITH
-- include: _accepted_pushes
, pings AS (
    SELECT r.customer_id, (p ->> '$.rtt_avg_ms')::DOUBLE AS rtt, (p ->> '$.jitter_ms')::DOUBLE AS jitter,
           (p ->> '$.packet_loss_pct')::DOUBLE AS loss
    FROM accepted a JOIN routers r USING (router_id), unnest(json_extract(a.j, '$.pings[*]')) AS t(p)
    WHERE r.customer_id IS NOT NULL
      AND a.time >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND a.time < TIMESTAMPTZ '2024-03-06 00:00:00+00'
),
kept AS (SELECT * FROM pings WHERE NOT (rtt = 0 AND loss = 100)),
k AS (
    SELECT customer_id, round(avg(rtt), 1)::DECIMAL(38, 1) AS avg_latency, round(avg(jitter), 1)::DECIMAL(38, 1) AS avg_jitter,
           round(avg(loss), 2)::DECIMAL(38, 2) AS avg_loss
    FROM kept GROUP BY 1
),
-- include: _wifi_clients
, w AS (
    SELECT s.customer_id,
           round(avg(CASE WHEN wifi_tx_attempts <> 0 THEN 100.0 * tx_retries / wifi_tx_attempts END), 1)::DECIMAL(38, 1) AS avg_retry
    FROM client_rows c JOIN sites s USING (site_id)
    WHERE c.is_wired = false
      AND c.time >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND c.time < TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY 1
)
SELECT c.customer_id, k.avg_latency, k.avg_jitter, k.avg_loss, w.avg_retry
FROM customers c LEFT JOIN k USING (customer_id) LEFT JOIN w USING (customer_id)
