WITH
-- include: _accepted_pushes
, h AS (
    SELECT a.router_id, r.customer_id, r.identity_name AS router, a.time, a.push_id,
           e ->> '$.name' AS gauge_name, e ->> '$.value' AS value, e ->> '$.unit' AS unit
    FROM accepted a JOIN routers r USING (router_id), unnest(json_extract(a.j, '$.health[*]')) AS t(e)
    WHERE r.customer_id IS NOT NULL
      AND a.time > TIMESTAMPTZ '2024-03-05 22:00:00+00' AND a.time <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
),
l AS (
    SELECT router_id, gauge_name, arg_max(h, (time, push_id)) AS r FROM h GROUP BY router_id, gauge_name
)
SELECT r.customer_id, router_id, r.router, gauge_name,
       CASE gauge_name WHEN 'cpu-temperature' THEN 'CPU temperature' WHEN 'board-temperature1' THEN 'Board temperature'
            WHEN 'sfp-temperature' THEN 'SFP temperature' WHEN 'temperature' THEN 'Temperature'
            WHEN 'fan1-speed' THEN 'Fan 1' WHEN 'fan2-speed' THEN 'Fan 2' WHEN 'fan-state' THEN 'Fan state'
            WHEN 'psu1-state' THEN 'PSU 1' WHEN 'psu2-state' THEN 'PSU 2' WHEN 'voltage' THEN 'Voltage'
            WHEN 'current' THEN 'Current' WHEN 'power-consumption' THEN 'Power draw'
            ELSE replace(gauge_name, '-', ' ') END AS gauge,
       r.value, coalesce(r.unit, '') AS unit
FROM l
