WITH
-- include: _flows
, cm AS (
    SELECT exporter_ip, date_trunc('minute', ts) AS minute, src AS client_ip, count(*) AS flows,
           sum(packets) AS packets, count(*) FILTER (WHERE packets = 1 AND proto = 'TCP') AS syn_like
    FROM flows WHERE s_priv GROUP BY ALL
),
agg AS (
    SELECT m.customer_id, cm.client_ip,
           round_even(max(flows) / 60.0, 1) AS peak_conn, round_even(max(packets) / 60.0, 1) AS peak_pps,
           round_even(100.0 * sum(syn_like) / greatest(sum(flows), 1), 0) AS syn_pct
    FROM cm JOIN exporter_map m USING (exporter_ip)
    WHERE m.customer_id IS NOT NULL
      AND cm.minute BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY peak_conn DESC, client_ip) AS position FROM agg)
SELECT customer_id, client_ip, peak_conn, peak_pps, syn_pct, position::INTEGER AS position FROM ranked WHERE position <= 15
