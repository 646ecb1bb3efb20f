WITH
-- include: _flows
, cm AS (
    SELECT exporter_ip, date_trunc('minute', ts) AS minute, src AS client_ip, count(*) AS flows,
           sum(packets) AS packets, count(*) FILTER (WHERE packets = 1 AND proto = 'TCP') AS syn_like
    FROM flows WHERE s_priv GROUP BY ALL
),
scans AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:05:00+00', TIMESTAMPTZ '2024-03-06 00:00:00+00', INTERVAL 5 MINUTE)) AS now
),
win AS (SELECT s.now, cm.* FROM scans s JOIN cm ON cm.minute > s.now - INTERVAL 10 MINUTE AND cm.minute <= s.now),
pc AS (
    SELECT now, exporter_ip, client_ip, max(flows) AS peak_flows, max(packets) AS peak_pkts,
           sum(flows) AS sum_flows, sum(syn_like) AS sum_syn
    FROM win WHERE exporter_ip IN (SELECT exporter_ip FROM exporter_map WHERE router_id IS NOT NULL) GROUP BY ALL
),
med AS (SELECT now, exporter_ip, quantile_cont(peak_flows, 0.5) AS median FROM pc GROUP BY ALL),
flags AS (
    SELECT pc.now, pc.exporter_ip, pc.client_ip, m.router_id, r.customer_id,
           pc.peak_flows / 60.0 * m.factor AS conn_rate, pc.peak_pkts / 60.0 * m.factor AS pps,
           CASE WHEN pc.sum_flows > 0 THEN pc.sum_syn / pc.sum_flows ELSE 0.0 END AS syn_ratio
    FROM pc JOIN med USING (now, exporter_ip) JOIN exporter_map m USING (exporter_ip) LEFT JOIN routers r ON r.router_id = m.router_id
    WHERE pc.peak_flows / 60.0 * m.factor >= 200 AND pc.peak_flows >= 10 * med.median
),
events AS (
    SELECT router_id, client_ip AS internal_ip, date_trunc('hour', now) AS incident_hour, max(customer_id) AS customer_id,
           min(now) AS first_seen, max(now) AS last_seen, max(conn_rate) AS peak_conn_rate, max(pps) AS peak_pps,
           arg_max(syn_ratio, (now, exporter_ip)) AS syn_ratio
    FROM flags GROUP BY router_id, client_ip, date_trunc('hour', now)
),
ranked AS (
    SELECT e.*, r.identity_name AS router,
           row_number() OVER (PARTITION BY e.customer_id ORDER BY peak_conn_rate DESC, internal_ip, incident_hour) AS position
    FROM events e LEFT JOIN routers r USING (router_id)
    WHERE e.customer_id IS NOT NULL
      AND last_seen >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND last_seen < TIMESTAMPTZ '2024-03-06 00:00:00+00'
)
SELECT customer_id, router, internal_ip, incident_hour, first_seen, last_seen, peak_conn_rate, peak_pps, syn_ratio,
       position::INTEGER AS position
FROM ranked WHERE position <= 50
