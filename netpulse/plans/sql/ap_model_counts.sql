WITH devices AS (
    SELECT DISTINCT d.* FROM wifi_devices d JOIN sites s USING (site_id) WHERE s.customer_id IS NOT NULL
),
ap_rows AS (
    SELECT d.polled_at AS time, d.poll_id, d.site_id, d.mac AS ap_mac, d.model
    FROM devices d WHERE d.vendor = 'unifi'
    UNION ALL
    SELECT d.polled_at, d.poll_id, d.site_id,
           CASE WHEN coalesce(d.mac, '') = '' THEN NULL
                WHEN length(lower(replace(replace(d.mac, '.', ''), ':', ''))) = 12
                THEN regexp_replace(lower(replace(replace(d.mac, '.', ''), ':', '')), '^(..)(..)(..)(..)(..)(..)$', '\1:\2:\3:\4:\5:\6')
                ELSE d.mac END,
           d.model
    FROM devices d WHERE d.vendor = 'ruijie' AND d.device_type = 'AP'
),
latest AS (
    SELECT s.customer_id, a.ap_mac, arg_max(a.model, (a.time, a.poll_id)) AS code
    FROM ap_rows a JOIN sites s USING (site_id)
    WHERE a.time > TIMESTAMPTZ '2024-03-05 23:45:00+00' AND a.time <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY s.customer_id, a.ap_mac
)
SELECT customer_id, code,
       CASE WHEN code IS NULL OR code = '' THEN 'Unknown'
            ELSE coalesce(CASE trim(code)
            WHEN 'BZ2' THEN 'UniFi AP'
            WHEN 'BZ2LR' THEN 'UniFi AP LR'
            WHEN 'U2O' THEN 'UniFi AP Outdoor'
            WHEN 'U2Sv2' THEN 'UniFi AP v2'
            WHEN 'U7LT' THEN 'UniFi AC Lite'
            WHEN 'U7LR' THEN 'UniFi AC LR'
            WHEN 'U7PG2' THEN 'UniFi AC Pro'
            WHEN 'U7MP' THEN 'UniFi AC Mesh Pro'
            WHEN 'U7MSH' THEN 'UniFi AC Mesh'
            WHEN 'U7HD' THEN 'UniFi AC HD'
            WHEN 'U7NHD' THEN 'UniFi nanoHD'
            WHEN 'UAP6MP' THEN 'UniFi U6 Pro'
            WHEN 'UALR6v2' THEN 'UniFi U6 LR'
            WHEN 'U6M' THEN 'UniFi U6 Mesh'
            WHEN 'U7PRO' THEN 'UniFi U7 Pro'
            WHEN 'US24P250' THEN 'UniFi Switch 24 PoE'
            WHEN 'US24PRO' THEN 'UniFi Switch Pro 24'
            WHEN 'US48P500' THEN 'UniFi Switch 48 PoE'
            WHEN 'USL48P' THEN 'UniFi Switch Lite 48 PoE'
            WHEN 'AP680(CD)' THEN 'Ruijie RG-AP680(CD)'
            WHEN 'AP720-L' THEN 'Ruijie RG-AP720-L'
            WHEN 'AP820-L(V2)' THEN 'Ruijie RG-AP820-L (V2)'
            WHEN 'AP820-L(V3)' THEN 'Ruijie RG-AP820-L (V3)'
            WHEN 'AP840-L' THEN 'Ruijie RG-AP840-L'
            WHEN 'RAP2200(E)' THEN 'Ruijie RG-RAP2200(E)'
            WHEN 'RAP2260(G)' THEN 'Ruijie RG-RAP2260(G)'
            WHEN 'RAP6262(G)' THEN 'Ruijie RG-RAP6262(G)'
            WHEN 'RAP73Pro' THEN 'Ruijie RG-RAP73 Pro'
            END,
            CASE WHEN starts_with(upper(trim(code)), 'RAP') OR starts_with(upper(trim(code)), 'AP') THEN 'Ruijie RG-' || trim(code)
                 WHEN starts_with(upper(trim(code)), 'U') OR starts_with(upper(trim(code)), 'BZ') THEN 'UniFi ' || trim(code)
                 ELSE trim(code) END) END AS model,
       count(*) AS count
FROM latest GROUP BY customer_id, code
