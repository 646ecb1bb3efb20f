WITH
-- include: _flows
, cm AS (
    SELECT exporter_ip, date_trunc('minute', ts) AS minute, src AS client_ip, count(*) AS flows,
           sum(packets) AS packets, count(*) FILTER (WHERE packets = 1 AND proto = 'TCP') AS syn_like
    FROM flows WHERE s_priv GROUP BY ALL
),
pc AS (
    SELECT exporter_ip, client_ip, max(flows) AS peak_flows, max(packets) AS peak_pkts,
           sum(flows) AS sum_flows, sum(syn_like) AS sum_syn
    FROM cm
    WHERE minute > TIMESTAMPTZ '2024-03-05 23:50:00+00' AND minute <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
      AND exporter_ip IN (SELECT exporter_ip FROM exporter_map WHERE router_id IS NOT NULL)
    GROUP BY ALL
),
med AS (SELECT exporter_ip, quantile_cont(peak_flows, 0.5) AS median FROM pc GROUP BY ALL)
SELECT pc.exporter_ip, pc.client_ip, m.router_id, r.customer_id,
       pc.peak_flows / 60.0 * m.factor AS conn_rate, pc.peak_pkts / 60.0 * m.factor AS pps,
       CASE WHEN pc.sum_flows > 0 THEN pc.sum_syn / pc.sum_flows ELSE 0.0 END AS syn_ratio, m.factor
FROM pc JOIN med USING (exporter_ip) JOIN exporter_map m USING (exporter_ip) LEFT JOIN routers r ON r.router_id = m.router_id
WHERE pc.peak_flows / 60.0 * m.factor >= 200 AND pc.peak_flows >= 10 * med.median
