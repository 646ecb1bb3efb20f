WITH
-- include: _flows
, recent AS (
    SELECT exporter_ip, ts FROM kept
    WHERE ts > TIMESTAMPTZ '2024-03-05 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
      AND exporter_ip NOT IN (SELECT exporter_ip FROM exporter_map WHERE customer_id IS NOT NULL)
),
agg AS (SELECT exporter_ip, count(*) AS flows, min(ts) AS first_seen, max(ts) AS last_seen FROM recent GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY flows DESC, exporter_ip)::INTEGER AS position FROM agg
