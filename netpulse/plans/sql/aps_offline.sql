WITH
-- include: _accepted_pushes
,
-- include: _gaps
, devices AS (
    SELECT DISTINCT d.* FROM wifi_devices d JOIN sites s USING (site_id) WHERE s.customer_id IS NOT NULL
),
rows_ AS (
    SELECT d.site_id, s.customer_id, coalesce(nullif(s.site_desc, ''), s.site_name) AS site,
           time_bucket(INTERVAL 5 MINUTE, d.polled_at, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket,
           CASE WHEN d.vendor = 'unifi' THEN d.state WHEN d.online_status = 'ON' THEN 1 ELSE 0 END AS state
    FROM devices d JOIN sites s USING (site_id)
    WHERE (d.vendor = 'unifi' OR d.device_type = 'AP') AND d.polled_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
),
b AS (
    SELECT site_id, customer_id, site, bucket, count(*) FILTER (WHERE state IS DISTINCT FROM 1) AS offline, count(*) AS total
    FROM rows_ GROUP BY ALL
),
base AS (SELECT site_id, quantile_cont(offline, 0.5) AS baseline FROM b GROUP BY 1),
f0 AS (
    SELECT b.*, base.baseline,
           b.offline >= base.baseline + greatest(3, round_even(0.05 * b.total, 0)) AS flagged
    FROM b JOIN base USING (site_id)
),
f AS (
    SELECT *, sum(CASE WHEN flagged THEN 0 ELSE 1 END) OVER (PARTITION BY site_id ORDER BY bucket) AS island,
           lead(bucket) OVER (PARTITION BY site_id ORDER BY bucket) AS nxt
    FROM f0
),
runs AS (
    SELECT customer_id, site_id, site, min(bucket) AS started_at, arg_max(nxt, bucket) AS ended_at,
           max(offline)::INTEGER AS ap_count, arg_min(total, bucket)::INTEGER AS site_total,
           floor(any_value(baseline))::INTEGER AS baseline_int
    FROM f WHERE flagged GROUP BY customer_id, site_id, site, island HAVING count(*) >= 2
)
SELECT customer_id, NULL::BIGINT AS router_id, 'aps_offline' AS kind, 'degraded' AS severity, started_at, ended_at,
       EXISTS (SELECT 1 FROM gaps g WHERE g.bucket >= started_at
               AND g.bucket <= coalesce(ended_at, TIMESTAMPTZ '2024-03-06 00:00:00+00')) AS monitoring_gap,
       site_id, site, ap_count, site_total, baseline_int
FROM runs
