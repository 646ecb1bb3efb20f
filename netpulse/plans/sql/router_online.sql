WITH
-- include: _accepted_pushes
, seen AS (
    SELECT router_id, max(time) AS last_seen FROM accepted
    WHERE time <= TIMESTAMPTZ '2024-03-06 00:00:00+00' GROUP BY router_id
)
SELECT r.router_id, s.last_seen,
       coalesce(TIMESTAMPTZ '2024-03-06 00:00:00+00' - s.last_seen < INTERVAL 15 MINUTE, false) AS online
FROM routers r LEFT JOIN seen s USING (router_id)
