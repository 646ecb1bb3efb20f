WITH
-- include: _wifi_clients
, c AS (
    SELECT s.customer_id, radio, count(DISTINCT client_mac) AS clients
    FROM client_rows c JOIN sites s USING (site_id)
    WHERE c.time > TIMESTAMPTZ '2024-03-05 23:45:00+00' AND c.time <= TIMESTAMPTZ '2024-03-06 00:00:00+00'
    GROUP BY ALL
)
SELECT customer_id, radio,
       CASE WHEN radio IS NULL OR radio = '' THEN 'Unknown' WHEN radio = 'ng' THEN '2.4 GHz' WHEN radio = 'na' THEN '5 GHz'
            WHEN radio = '6e' THEN '6 GHz' ELSE radio END AS band,
       clients, round_even(100.0 * clients / greatest(sum(clients) OVER (PARTITION BY customer_id), 1), 1) AS share
FROM c
