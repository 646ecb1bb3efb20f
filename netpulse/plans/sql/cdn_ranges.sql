WITH o AS (
    SELECT range_id, label, cidr,
           regexp_full_match(cidr, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(/[0-9]{1,2})?') AS ok
    FROM ip_ranges WHERE source = 'override'
),
p AS (
    SELECT range_id, label,
           string_split(split_part(cidr, '/', 1), '.') AS octets,
           CASE WHEN contains(cidr, '/') THEN split_part(cidr, '/', 2)::INT ELSE 32 END AS prefix
    FROM o WHERE ok
),
v AS (
    SELECT range_id, label, prefix,
           list_reduce(list_transform(octets, lambda x: x::BIGINT), lambda a, b: a * 256 + b) AS addr
    FROM p WHERE prefix BETWEEN 0 AND 32 AND list_bool_and(list_transform(octets, lambda x: x::INT <= 255))
)
SELECT range_id, addr - addr % (2::BIGINT ** (32 - prefix))::BIGINT AS ip_start,
       addr - addr % (2::BIGINT ** (32 - prefix))::BIGINT + (2::BIGINT ** (32 - prefix))::BIGINT - 1 AS ip_end, label
FROM v
