WITH
-- include: _flows
, wide AS (
    SELECT *, s_priv OR src = exporter_ip AS s_in, d_priv OR dst = exporter_ip AS d_in FROM flows
),
ext AS (
    SELECT exporter_ip, date_trunc('hour', ts) AS hour, coalesce(CASE WHEN s_in THEN d_num ELSE s_num END, 0) AS e,
           bytes, packets
    FROM wide WHERE s_in <> d_in
),
o AS (
    SELECT range_id, label, trim(cidr) AS c FROM ip_ranges WHERE source = 'override'
      AND regexp_full_match(cidr, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(/[0-9]{1,2})?')
),
ob AS (
    SELECT range_id, label,
           list_reduce(list_transform(string_split(split_part(c, '/', 1), '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) AS addr,
           CASE WHEN contains(c, '/') THEN split_part(c, '/', 2)::INT ELSE 32 END AS prefix
    FROM o WHERE list_bool_and(list_transform(string_split(split_part(c, '/', 1), '.'), lambda x: x::INT <= 255))
),
cdn AS (
    SELECT range_id, label, addr - addr % (2::BIGINT ** (32 - prefix))::BIGINT AS s,
           addr - addr % (2::BIGINT ** (32 - prefix))::BIGINT + (2::BIGINT ** (32 - prefix))::BIGINT - 1 AS t
    FROM ob WHERE prefix BETWEEN 0 AND 32
),
ips AS (SELECT DISTINCT e FROM ext),
cdn_hit AS (
    SELECT ips.e, arg_min(cdn.label, (cdn.s, cdn.t, cdn.range_id)) AS label
    FROM ips JOIN cdn ON ips.e BETWEEN cdn.s AND cdn.t GROUP BY ips.e
),
asn_hit AS (
    SELECT ips.e, arg_min(a.org, (a.ip_start, a.range_id)) AS org, arg_min(a.asn, (a.ip_start, a.range_id)) AS asn
    FROM ips JOIN ip_ranges a ON a.source = 'asn' AND ips.e BETWEEN a.ip_start AND a.ip_end GROUP BY ips.e
),
labels AS (
    SELECT ips.e, CASE WHEN coalesce(c.label, '') <> '' THEN c.label
                      ELSE coalesce(a.org, '') || ' (AS' || coalesce(a.asn, 0)::VARCHAR || ')' END AS provider
    FROM ips LEFT JOIN cdn_hit c USING (e) LEFT JOIN asn_hit a USING (e)
)
, ph AS (
    SELECT exporter_ip, hour, provider, sum(bytes)::BIGINT AS bytes FROM ext JOIN labels USING (e) GROUP BY ALL
)
, sums AS (
    SELECT m.customer_id, provider, sum(bytes)::BIGINT AS bytes
    FROM ph JOIN exporter_map m USING (exporter_ip)
    WHERE m.customer_id IS NOT NULL AND hour >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND hour < TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY bytes DESC, provider) AS position FROM sums)
SELECT customer_id, provider, bytes,
       CASE WHEN bytes < 1024 THEN printf('%.0f B', bytes::DOUBLE)
            WHEN bytes < 1024 ^ 2 THEN printf('%.0f KiB', round_even(bytes / 1024.0, 0))
            WHEN bytes < 1024 ^ 3 THEN printf('%.2f MiB', round_even(bytes / 1024.0 ^ 2, 2))
            WHEN bytes < 1024 ^ 4 THEN printf('%.2f GiB', round_even(bytes / 1024.0 ^ 3, 2))
            WHEN bytes < 1024 ^ 5 THEN printf('%.2f TiB', round_even(bytes / 1024.0 ^ 4, 2))
            ELSE printf('%.2f PiB', round_even(bytes / 1024.0 ^ 5, 2)) END AS bytes_human,
       CASE WHEN (contains(upper(provider), 'GOOGLE') AND (contains(upper(provider), 'CACHE') OR contains(upper(provider), 'CDN')))
                 OR contains(upper(provider), 'YOUTUBE') THEN 'youtube'
            WHEN contains(upper(provider), 'GOOGLE') THEN 'google'
            WHEN contains(upper(provider), 'META') OR contains(upper(provider), 'FACEBOOK') THEN 'meta'
            WHEN contains(upper(provider), 'TIKTOK') OR contains(upper(provider), 'BYTEDANCE') THEN 'tiktok'
            WHEN contains(upper(provider), 'AMAZON') OR contains(upper(provider), 'AWS') THEN 'amazon'
            WHEN contains(upper(provider), 'APPLE') THEN 'apple'
            WHEN contains(upper(provider), 'CLOUDFLARE') THEN 'cloudflare'
            WHEN contains(upper(provider), 'MICROSOFT') THEN 'microsoft'
            WHEN contains(upper(provider), 'TELEGRAM') THEN 'telegram'
            WHEN contains(upper(provider), 'LINODE') THEN 'linode'
            WHEN contains(upper(provider), 'DIGITALOCEAN') THEN 'digitalocean'
            WHEN contains(upper(provider), 'ROBLOX') THEN 'roblox'
            ELSE 'globe' END AS brand,
       position::INTEGER AS position
FROM ranked WHERE position <= 15
