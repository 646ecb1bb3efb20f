WITH
-- include: _wifi_clients
, roll AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket, site_id,
           sum(signal) AS sig_sum, count(signal) AS sig_cnt, sum(satisfaction) AS sat_sum, count(satisfaction) AS sat_cnt,
           sum(tx_retries) AS retries, sum(wifi_tx_attempts) AS attempts
    FROM client_rows GROUP BY ALL
),
agg AS (
    SELECT s.customer_id, bucket,
           CASE WHEN sum(sig_cnt) <> 0 THEN sum(sig_sum)::DOUBLE / sum(sig_cnt) END AS avg_signal,
           CASE WHEN sum(sat_cnt) <> 0 THEN sum(sat_sum)::DOUBLE / sum(sat_cnt) END AS avg_satisfaction,
           CASE WHEN sum(attempts) <> 0 THEN 100.0 * sum(retries) / sum(attempts) END AS retry_pct
    FROM roll JOIN sites s USING (site_id)
    WHERE s.customer_id IS NOT NULL
      AND bucket BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY ALL
),
grid AS (
    SELECT c.customer_id, g.bucket FROM (SELECT DISTINCT customer_id FROM agg) c,
        (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-03-05 23:55:00+00', INTERVAL 5 MINUTE)) AS bucket) g
)
SELECT coalesce(g.customer_id, a.customer_id) AS customer_id, coalesce(g.bucket, a.bucket) AS bucket,
       a.avg_signal, a.avg_satisfaction, a.retry_pct
FROM grid g FULL OUTER JOIN agg a ON g.customer_id = a.customer_id AND g.bucket = a.bucket
