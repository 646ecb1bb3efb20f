WITH kept AS (
    SELECT to_timestamp(time_received_ns // 1000000000) AS ts, sampler_address AS exporter_ip,
           coalesce(src_addr, '') AS src, coalesce(dst_addr, '') AS dst, coalesce(bytes, 0)::BIGINT AS bytes
    FROM flow_records
    WHERE time_received_ns IS NOT NULL AND coalesce(bytes, 0) <= 10000000000000 AND coalesce(packets, 0) <= 10000000000
),
n AS (
    SELECT *,
        CASE WHEN regexp_full_match(src, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_bool_and(list_transform(string_split(src, '.'), lambda x: x::INT <= 255))
             THEN list_reduce(list_transform(string_split(src, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) END AS s_num,
        CASE WHEN regexp_full_match(dst, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_bool_and(list_transform(string_split(dst, '.'), lambda x: x::INT <= 255))
             THEN list_reduce(list_transform(string_split(dst, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) END AS d_num
    FROM kept
),
f AS (
    SELECT *,
        coalesce(s_num BETWEEN 167772160 AND 184549375 OR s_num BETWEEN 2886729728 AND 2887778303
              OR s_num BETWEEN 3232235520 AND 3232301055 OR s_num BETWEEN 1681915904 AND 1686110207, false) OR src = exporter_ip AS s_in,
        coalesce(d_num BETWEEN 167772160 AND 184549375 OR d_num BETWEEN 2886729728 AND 2887778303
              OR d_num BETWEEN 3232235520 AND 3232301055 OR d_num BETWEEN 1681915904 AND 1686110207, false) OR dst = exporter_ip AS d_in
    FROM n
)
SELECT exporter_ip, date_trunc('hour', ts) AS hour,
       sum(CASE WHEN d_in THEN bytes ELSE 0 END)::BIGINT AS download,
       sum(CASE WHEN s_in THEN bytes ELSE 0 END)::BIGINT AS upload
FROM f WHERE s_in <> d_in GROUP BY ALL
