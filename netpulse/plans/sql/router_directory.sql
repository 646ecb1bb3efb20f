WITH
-- include: _accepted_pushes
, seen AS (SELECT router_id, max(time) AS t FROM accepted WHERE time <= TIMESTAMPTZ '2024-03-06 00:00:00+00' GROUP BY 1),
kept AS (
    SELECT r.router_id, r.identity_name, r.customer_id, c.name AS customer_name, r.mgmt_host, r.priority,
           coalesce(TIMESTAMPTZ '2024-03-06 00:00:00+00' - s.t < INTERVAL 15 MINUTE, false) AS online
    FROM routers r LEFT JOIN customers c USING (customer_id) LEFT JOIN seen s USING (router_id)
    WHERE contains(lower(r.identity_name), 'ar') OR contains(lower(coalesce(c.name, '')), 'ar')
       OR contains(lower(coalesce(r.mgmt_host, '')), 'ar')
)
SELECT *, row_number() OVER (ORDER BY customer_name NULLS LAST, identity_name, router_id)::INTEGER AS position,
       count(*) OVER () AS total
FROM kept
