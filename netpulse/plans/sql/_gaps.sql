counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           count(DISTINCT router_id) AS routers
    FROM accepted WHERE time >= TIMESTAMPTZ '2024-03-04 00:00:00+00' GROUP BY 1
),
stats AS (SELECT count(*) AS n, list_sort(list(routers))[floor(count(*) / 2)::BIGINT + 1] AS median FROM counts),
gaps AS (SELECT c.bucket FROM counts c, stats s WHERE s.n >= 4 AND c.routers < 0.6 * s.median)
