WITH
-- include: _accepted_pushes
, roll AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, a.time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket, a.router_id,
           p ->> '$.target_name' AS target_name, avg((p ->> '$.rtt_avg_ms')::DOUBLE) AS latency,
           avg((p ->> '$.jitter_ms')::DOUBLE) AS jitter, avg((p ->> '$.packet_loss_pct')::DOUBLE) AS loss
    FROM accepted a, unnest(json_extract(a.j, '$.pings[*]')) AS t(p)
    GROUP BY ALL
),
inp AS (
    SELECT * FROM roll WHERE bucket BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-06 00:00:00+00'
),
grid AS (
    SELECT c.*, g.bucket FROM (SELECT DISTINCT router_id, target_name FROM inp) c,
        (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-03-05 23:55:00+00', INTERVAL 5 MINUTE)) AS bucket) g
)
SELECT coalesce(g.router_id, a.router_id) AS router_id, coalesce(g.target_name, a.target_name) AS target_name,
       coalesce(g.bucket, a.bucket) AS bucket, a.latency, a.jitter, a.loss
FROM grid g FULL OUTER JOIN inp a ON g.router_id = a.router_id AND g.target_name = a.target_name AND g.bucket = a.bucket
