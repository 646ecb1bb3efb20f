SELECT to_timestamp(time_received_ns // 1000000000) AS ts, sampler_address AS exporter_ip,
       coalesce(src_addr, '') AS src_addr, coalesce(dst_addr, '') AS dst_addr,
       coalesce(src_port, 0) AS src_port, coalesce(dst_port, 0) AS dst_port, coalesce(proto, '') AS proto,
       coalesce(bytes, 0)::BIGINT AS bytes, coalesce(packets, 0)::BIGINT AS packets,
       coalesce(in_if, 0) AS in_if, coalesce(out_if, 0) AS out_if, coalesce(sampling_rate, 0) AS sampling_rate
FROM flow_records
WHERE time_received_ns IS NOT NULL AND coalesce(bytes, 0) <= 10000000000000 AND coalesce(packets, 0) <= 10000000000
