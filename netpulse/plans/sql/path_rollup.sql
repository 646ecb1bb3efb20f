WITH
-- include: _accepted_pushes
SELECT time_bucket(INTERVAL 5 MINUTE, a.time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket, a.router_id,
       p ->> '$.target_name' AS target_name, avg((p ->> '$.rtt_avg_ms')::DOUBLE) AS latency,
       avg((p ->> '$.jitter_ms')::DOUBLE) AS jitter, avg((p ->> '$.packet_loss_pct')::DOUBLE) AS loss
FROM accepted a, unnest(json_extract(a.j, '$.pings[*]')) AS t(p)
GROUP BY ALL
