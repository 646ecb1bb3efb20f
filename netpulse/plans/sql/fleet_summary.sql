WITH
-- include: _accepted_pushes
, seen AS (SELECT router_id, max(time) AS t FROM accepted WHERE time <= TIMESTAMPTZ '2024-03-06 00:00:00+00' GROUP BY 1)
SELECT count(*) AS routers,
       count(*) FILTER (WHERE TIMESTAMPTZ '2024-03-06 00:00:00+00' - s.t < INTERVAL 15 MINUTE) AS online,
       count(*) FILTER (WHERE priority = 'critical') AS critical,
       count(*) FILTER (WHERE last_deploy_status = 'ok') AS deploy_ok,
       count(*) FILTER (WHERE last_deploy_status = 'failed') AS deploy_failed,
       (SELECT count(*) FROM sites) AS sites,
       (SELECT count(*) FROM sites WHERE customer_id IS NOT NULL) AS collecting,
       (SELECT count(*) FROM sites WHERE customer_id IS NULL) AS not_collecting
FROM routers r LEFT JOIN seen s USING (router_id)
