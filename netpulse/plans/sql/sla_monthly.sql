WITH
-- include: _sla
SELECT customer_id, month,
       ['Januari','Februari','Maret','April','Mei','Juni','Juli','Agustus','September','Oktober','November','Desember'][month(month)] || ' ' || year(month) AS label,
       count(*) AS services, sum(node_count)::BIGINT AS total_nodes,
       CASE WHEN sum(node_count) <> 0 THEN sum(sla_pct::DOUBLE * node_count) / sum(node_count) END AS total_sla,
       CASE WHEN sum(node_count) <> 0 THEN printf('%.2f%%', round_even(sum(sla_pct::DOUBLE * node_count) / sum(node_count), 2)) ELSE 'n/a' END AS sla_fmt
FROM sla WHERE month >= DATE '2023-11-01' AND month < DATE '2024-03-06'
GROUP BY customer_id, month
