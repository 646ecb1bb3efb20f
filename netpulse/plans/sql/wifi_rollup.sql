WITH
-- include: _wifi_clients
SELECT time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS bucket, site_id,
       sum(signal)::BIGINT AS sig_sum, count(signal) AS sig_cnt, sum(satisfaction)::BIGINT AS sat_sum,
       count(satisfaction) AS sat_cnt, sum(tx_retries)::BIGINT AS retries, sum(wifi_tx_attempts)::BIGINT AS attempts
FROM client_rows GROUP BY ALL
