WITH rc AS (SELECT customer_id, count(*) AS n FROM routers WHERE customer_id IS NOT NULL GROUP BY 1),
     sc AS (SELECT customer_id, count(*) AS n FROM sites WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.name, c.address, coalesce(rc.n, 0) AS routers, coalesce(sc.n, 0) AS sites,
       coalesce(rc.n, 0) = 0 AND coalesce(sc.n, 0) = 0 AS deletable,
       row_number() OVER (ORDER BY c.name COLLATE "binary", c.customer_id)::INTEGER AS position
FROM customers c LEFT JOIN rc USING (customer_id) LEFT JOIN sc USING (customer_id)
