SELECT s.site_id, s.controller_id, s.vendor, s.site_name,
       coalesce(nullif(s.site_desc, ''), s.site_name) AS label, s.customer_id, c.name AS customer_name,
       s.customer_id IS NOT NULL AS assigned,
       row_number() OVER (ORDER BY s.customer_id IS NULL, c.name NULLS LAST,
                          coalesce(nullif(s.site_desc, ''), s.site_name), s.site_id)::INTEGER AS position
FROM sites s LEFT JOIN customers c USING (customer_id)
