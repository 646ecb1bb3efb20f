WITH
-- include: _flows
, th AS (
    SELECT exporter_ip, date_trunc('hour', ts) AS hour,
           sum(CASE WHEN d_priv OR dst = exporter_ip THEN bytes ELSE 0 END) AS download,
           sum(CASE WHEN s_priv OR src = exporter_ip THEN bytes ELSE 0 END) AS upload
    FROM flows WHERE (s_priv OR src = exporter_ip) <> (d_priv OR dst = exporter_ip) GROUP BY ALL
)
SELECT m.customer_id, th.hour, sum(download)::BIGINT AS download, sum(upload)::BIGINT AS upload
FROM th JOIN exporter_map m USING (exporter_ip)
WHERE m.customer_id IS NOT NULL
  AND th.hour BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-06 00:00:00+00'
GROUP BY ALL
