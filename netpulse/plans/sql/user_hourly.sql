WITH
-- include: _flows
SELECT exporter_ip, date_trunc('hour', ts) AS hour, CASE WHEN s_priv THEN src ELSE dst END AS internal_ip,
       sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets
FROM flows WHERE s_priv <> d_priv GROUP BY ALL
