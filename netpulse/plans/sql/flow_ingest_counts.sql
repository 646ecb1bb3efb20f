SELECT count(*) FILTER (WHERE time_received_ns IS NOT NULL AND coalesce(bytes, 0) <= 10000000000000 AND coalesce(packets, 0) <= 10000000000) AS kept,
       count(*) FILTER (WHERE time_received_ns IS NOT NULL AND (coalesce(bytes, 0) > 10000000000000 OR coalesce(packets, 0) > 10000000000)) AS dropped,
       count(*) FILTER (WHERE time_received_ns IS NULL) AS unparsable
FROM flow_records
