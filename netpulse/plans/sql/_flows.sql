kept AS (
    SELECT to_timestamp(time_received_ns // 1000000000) AS ts, sampler_address AS exporter_ip,
           coalesce(src_addr, '') AS src, coalesce(dst_addr, '') AS dst, coalesce(proto, '') AS proto,
           coalesce(bytes, 0)::BIGINT AS bytes, coalesce(packets, 0)::BIGINT AS packets
    FROM flow_records
    WHERE time_received_ns IS NOT NULL AND coalesce(bytes, 0) <= 10000000000000 AND coalesce(packets, 0) <= 10000000000
),
numbered AS (
    SELECT *,
        CASE WHEN regexp_full_match(src, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_bool_and(list_transform(string_split(src, '.'), lambda x: x::INT <= 255))
             THEN list_reduce(list_transform(string_split(src, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) END AS s_num,
        CASE WHEN regexp_full_match(dst, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_bool_and(list_transform(string_split(dst, '.'), lambda x: x::INT <= 255))
             THEN list_reduce(list_transform(string_split(dst, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) END AS d_num
    FROM kept
),
flows AS (
    SELECT *,
        coalesce(s_num BETWEEN 167772160 AND 184549375 OR s_num BETWEEN 2886729728 AND 2887778303
              OR s_num BETWEEN 3232235520 AND 3232301055 OR s_num BETWEEN 1681915904 AND 1686110207, false) AS s_priv,
        coalesce(d_num BETWEEN 167772160 AND 184549375 OR d_num BETWEEN 2886729728 AND 2887778303
              OR d_num BETWEEN 3232235520 AND 3232301055 OR d_num BETWEEN 1681915904 AND 1686110207, false) AS d_priv
    FROM numbered
),
exporter_blocks_v AS (
    SELECT block_id, router_id, trim(cidr) AS c FROM exporter_blocks
),
block_bounds AS (
    SELECT block_id, router_id,
           list_reduce(list_transform(string_split(split_part(c, '/', 1), '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) AS addr,
           CASE WHEN contains(c, '/') THEN split_part(c, '/', 2)::INT ELSE 32 END AS prefix
    FROM exporter_blocks_v
    WHERE regexp_full_match(c, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(/[0-9]{1,2})?')
      AND list_bool_and(list_transform(string_split(split_part(c, '/', 1), '.'), lambda x: x::INT <= 255))
),
usable AS (
    SELECT block_id, router_id, addr - addr % (2::BIGINT ** (32 - prefix))::BIGINT AS lo,
           (2::BIGINT ** (32 - prefix))::BIGINT AS size
    FROM block_bounds WHERE prefix BETWEEN 0 AND 32 AND (2::BIGINT ** (32 - prefix)) <= 1024
),
addresses AS (
    SELECT block_id, router_id, unnest(generate_series(lo, lo + size - 1)) AS ip FROM usable
),
cust_map AS (
    SELECT a.ip, arg_max(r.customer_id, a.block_id) AS customer_id, arg_max(c.name, a.block_id) AS customer_name
    FROM addresses a JOIN routers r USING (router_id) JOIN customers c ON c.customer_id = r.customer_id GROUP BY a.ip
),
router_map AS (
    SELECT a.ip, arg_max(r.router_id, a.block_id) AS router_id,
           arg_max(CASE WHEN coalesce(r.flow_sampling_interval, 0) > 0
                        THEN (r.flow_sampling_interval + coalesce(r.flow_sampling_space, 0))::DOUBLE / r.flow_sampling_interval
                        ELSE 1.0 END, a.block_id) AS factor
    FROM addresses a JOIN routers r USING (router_id) WHERE r.flow_enabled GROUP BY a.ip
),
exporter_map AS (
    SELECT concat_ws('.', (ip >> 24) & 255, (ip >> 16) & 255, (ip >> 8) & 255, ip & 255) AS exporter_ip,
           c.customer_id, c.customer_name, r.router_id, r.factor
    FROM cust_map c FULL OUTER JOIN router_map r USING (ip)
)
