WITH
-- include: _accepted_pushes
,
-- include: _gaps
, p AS (
    SELECT a.router_id, r.customer_id, a.time,
           lead(a.time) OVER (PARTITION BY a.router_id ORDER BY a.time, a.push_id) AS nxt
    FROM accepted a JOIN routers r USING (router_id)
    WHERE r.customer_id IS NOT NULL AND a.time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
),
outages AS (
    SELECT customer_id, time AS s, nxt AS e FROM p WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(time) > 780000000
    UNION ALL
    SELECT customer_id, max(time), NULL FROM p GROUP BY customer_id, router_id
    HAVING epoch_us(TIMESTAMPTZ '2024-03-06 00:00:00+00') - epoch_us(max(time)) > 780000000
),
pings AS (
    SELECT a.router_id, r.customer_id, time_bucket(INTERVAL 5 MINUTE, a.time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           (x ->> '$.rtt_avg_ms')::DOUBLE AS rtt, (x ->> '$.packet_loss_pct')::DOUBLE AS loss
    FROM accepted a JOIN routers r USING (router_id), unnest(json_extract(a.j, '$.pings[*]')) AS t(x)
    WHERE r.customer_id IS NOT NULL AND a.time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
),
b AS (
    SELECT router_id, customer_id, bucket, count(*) >= 2 AND count(*) FILTER (WHERE loss >= 99) = count(*) AS flagged
    FROM pings WHERE NOT (rtt = 0 AND loss = 100) GROUP BY ALL
),
f AS (
    SELECT *, sum(CASE WHEN flagged THEN 0 ELSE 1 END) OVER (PARTITION BY router_id ORDER BY bucket) AS island,
           lead(bucket) OVER (PARTITION BY router_id ORDER BY bucket) AS nxt FROM b
),
down AS (
    SELECT customer_id, min(bucket) AS s, arg_max(nxt, bucket) AS e FROM f WHERE flagged
    GROUP BY customer_id, router_id, island HAVING count(*) >= 2
),
inc AS (
    SELECT customer_id, s, e,
           EXISTS (SELECT 1 FROM gaps g WHERE g.bucket >= s AND g.bucket <= coalesce(e, TIMESTAMPTZ '2024-03-06 00:00:00+00')) AS gap
    FROM (SELECT * FROM outages UNION ALL SELECT * FROM down)
    WHERE s < TIMESTAMPTZ '2024-03-06 00:00:00+00' AND (e IS NULL OR e > TIMESTAMPTZ '2024-03-04 00:00:00+00')
),
secs AS (
    SELECT customer_id, gap,
           greatest((epoch_us(least(coalesce(e, TIMESTAMPTZ '2024-03-06 00:00:00+00'), TIMESTAMPTZ '2024-03-06 00:00:00+00'))
                    - epoch_us(greatest(s, TIMESTAMPTZ '2024-03-04 00:00:00+00'))) / 1e6, 0) AS secs
    FROM inc
),
sums AS (
    SELECT customer_id, sum(secs) FILTER (WHERE gap) AS excluded, sum(secs) FILTER (WHERE NOT gap) AS counted
    FROM secs GROUP BY 1
)
SELECT c.customer_id,
       round_even(100 * (1 - least(coalesce(counted, 0), 172800) / 172800.0), 3) AS availability,
       round_even(coalesce(counted, 0) / 60, 1) AS downtime_minutes,
       round_even(coalesce(excluded, 0) / 60, 1) AS excluded_minutes
FROM customers c LEFT JOIN sums USING (customer_id)
