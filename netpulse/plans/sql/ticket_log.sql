WITH
-- include: _sla
, months AS (
    SELECT DISTINCT customer_id, month FROM sla WHERE month >= DATE '2023-11-01' AND month < DATE '2024-03-06'
),
t AS (
    SELECT t.*, date_trunc('month', t.tanggal)::DATE AS month FROM tickets t
    WHERE tanggal >= DATE '2023-11-01' AND tanggal < DATE '2024-03-06'
)
SELECT t.customer_id, t.month, t.post_id, t.ticket_no, t.tanggal, t.description, t.action, t.status,
       CASE WHEN t.mttr_seconds IS NULL THEN '–'
            ELSE printf('%02d:%02d:%02d', t.mttr_seconds // 3600, t.mttr_seconds % 3600 // 60, t.mttr_seconds % 60) END AS mttr_fmt,
       row_number() OVER (PARTITION BY t.customer_id, t.month ORDER BY t.tanggal, t.ticket_no, t.post_id)::INTEGER AS position
FROM t JOIN months m USING (customer_id, month)
