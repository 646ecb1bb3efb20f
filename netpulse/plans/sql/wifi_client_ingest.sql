WITH c AS (
    SELECT DISTINCT c.* FROM wifi_clients c JOIN sites s USING (site_id) WHERE s.customer_id IS NOT NULL
),
serials AS (
    SELECT poll_id, serial,
           max(CASE WHEN length(lower(replace(replace(mac, '.', ''), ':', ''))) = 12
                    THEN regexp_replace(lower(replace(replace(mac, '.', ''), ':', '')), '^(..)(..)(..)(..)(..)(..)$', '\1:\2:\3:\4:\5:\6')
                    ELSE mac END) AS ap_mac
    FROM wifi_devices WHERE vendor = 'ruijie' AND coalesce(serial, '') <> '' GROUP BY poll_id, serial
)
SELECT polled_at AS time, poll_id, site_id, mac AS client_mac, ap_ref AS ap_mac, signal, satisfaction, radio,
       tx_retries, wifi_tx_attempts, tx_rate, rx_rate, noise, try_cast(trim(channel) AS INTEGER) AS channel,
       essid, is_wired, hostname, ip
FROM c WHERE vendor = 'unifi'
UNION ALL
SELECT c.polled_at, c.poll_id, c.site_id,
       CASE WHEN coalesce(c.mac, '') = '' THEN NULL
            WHEN length(lower(replace(replace(c.mac, '.', ''), ':', ''))) = 12
            THEN regexp_replace(lower(replace(replace(c.mac, '.', ''), ':', '')), '^(..)(..)(..)(..)(..)(..)$', '\1:\2:\3:\4:\5:\6')
            ELSE c.mac END,
       s.ap_mac, c.signal, NULL, CASE c.radio WHEN '2.4G' THEN 'ng' WHEN '5G' THEN 'na' END,
       NULL, NULL, NULL, NULL, NULL, try_cast(trim(c.channel) AS INTEGER), c.essid, false, c.hostname, c.ip
FROM c LEFT JOIN serials s ON s.poll_id = c.poll_id AND s.serial = c.ap_ref
WHERE c.vendor = 'ruijie'
