WITH
-- include: _wifi_clients
, latest_clients AS (
    SELECT s.customer_id, arg_max(c, (c.time, c.poll_id)) AS r
    FROM client_rows c JOIN sites s USING (site_id)
    WHERE c.time > TIMESTAMPTZ '2024-03-05 23:45:00+00' AND c.time <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY s.customer_id, c.site_id, c.client_mac
),
cl AS (
    SELECT customer_id, count(*) AS wifi_clients, round(avg(r.satisfaction), 1)::DECIMAL(38, 1) AS avg_satisfaction,
           round(avg(r.signal - r.noise), 1)::DECIMAL(38, 1) AS avg_snr
    FROM latest_clients WHERE r.is_wired = false GROUP BY 1
),
devices AS (
    SELECT DISTINCT d.* FROM wifi_devices d JOIN sites s USING (site_id) WHERE s.customer_id IS NOT NULL
),
aps AS (
    SELECT s.customer_id,
           arg_max(CASE WHEN d.vendor = 'unifi' THEN d.state WHEN d.online_status = 'ON' THEN 1 ELSE 0 END,
                   (d.polled_at, d.poll_id)) AS state
    FROM devices d JOIN sites s USING (site_id)
    WHERE (d.vendor = 'unifi' OR d.device_type = 'AP')
      AND d.polled_at > TIMESTAMPTZ '2024-03-05 23:45:00+00' AND d.polled_at <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY s.customer_id, d.mac
),
ap AS (
    SELECT customer_id, count(*) FILTER (WHERE state = 1) AS aps_online,
           count(*) FILTER (WHERE state IS DISTINCT FROM 1) AS aps_offline
    FROM aps GROUP BY 1
)
SELECT c.customer_id, coalesce(cl.wifi_clients, 0) AS wifi_clients, cl.avg_satisfaction, cl.avg_snr,
       coalesce(ap.aps_online, 0) AS aps_online, coalesce(ap.aps_offline, 0) AS aps_offline
FROM customers c LEFT JOIN cl USING (customer_id) LEFT JOIN ap USING (customer_id)
