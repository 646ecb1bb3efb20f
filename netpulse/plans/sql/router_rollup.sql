WITH
-- include: _accepted_pushes
SELECT time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket, router_id,
       avg((j ->> '$.cpu_load_pct')::DOUBLE) AS cpu, avg((j ->> '$.ram_used_bytes')::DOUBLE) AS ram_used,
       avg((j ->> '$.ram_total_bytes')::DOUBLE) AS ram_total, avg((j ->> '$.disk_used_bytes')::DOUBLE) AS disk_used,
       avg((j ->> '$.disk_total_bytes')::DOUBLE) AS disk_total
FROM accepted GROUP BY ALL
