clients AS (
    SELECT DISTINCT c.* FROM wifi_clients c JOIN sites s USING (site_id) WHERE s.customer_id IS NOT NULL
),
client_rows AS (
    SELECT polled_at AS time, poll_id, site_id, mac AS client_mac, signal, noise, satisfaction, radio,
           tx_retries, wifi_tx_attempts, is_wired
    FROM clients WHERE vendor = 'unifi'
)
