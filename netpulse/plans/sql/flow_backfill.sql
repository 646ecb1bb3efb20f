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
    SELECT exporter_ip, hour, provider, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets
    FROM ext JOIN labels USING (e) GROUP BY ALL
),
bounds AS (
    SELECT CASE WHEN min(ts) = date_trunc('hour', min(ts)) THEN min(ts) ELSE date_trunc('hour', min(ts)) + INTERVAL 1 HOUR END AS first_hour,
           date_trunc('hour', max(ts)) AS last_hour
    FROM kept
)
SELECT exporter_ip, hour, provider, bytes, packets
FROM ph, bounds WHERE hour >= first_hour AND hour <= last_hour
