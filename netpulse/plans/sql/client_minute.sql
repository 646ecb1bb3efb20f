WITH kept AS (
    SELECT to_timestamp(time_received_ns // 1000000000) AS ts, sampler_address AS exporter_ip,
           coalesce(src_addr, '') AS src, coalesce(proto, '') AS proto,
           coalesce(bytes, 0)::BIGINT AS bytes, coalesce(packets, 0)::BIGINT AS packets
    FROM flow_records
    WHERE time_received_ns IS NOT NULL AND coalesce(bytes, 0) <= 10000000000000 AND coalesce(packets, 0) <= 10000000000
),
n AS (
    SELECT *,
        CASE WHEN regexp_full_match(src, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_bool_and(list_transform(string_split(src, '.'), lambda x: x::INT <= 255))
             THEN list_reduce(list_transform(string_split(src, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) END AS s_num
    FROM kept
)
SELECT exporter_ip, date_trunc('minute', ts) AS minute, src AS client_ip,
       count(*) AS flows, sum(packets)::BIGINT AS packets, sum(bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE packets = 1 AND proto = 'TCP') AS syn_like
FROM n
WHERE s_num BETWEEN 167772160 AND 184549375 OR s_num BETWEEN 2886729728 AND 2887778303
   OR s_num BETWEEN 3232235520 AND 3232301055 OR s_num BETWEEN 1681915904 AND 1686110207
GROUP BY ALL
