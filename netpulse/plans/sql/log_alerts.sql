WITH logs AS (
    SELECT received_at AS ts, transport,
           CASE WHEN transport = 'docker' THEN 'docker_containers' ELSE 'mikrotik_syslog' END AS job,
           CASE WHEN transport = 'docker' THEN regexp_replace(source, '^/', '') END AS container,
           decode(payload, 'replace') AS text
    FROM log_lines
),
parsed AS (
    SELECT ts, job, container,
           CASE WHEN job = 'mikrotik_syslog' AND regexp_matches(text, '^<[0-9]+>') THEN trim(regexp_replace(text, '^<[0-9]+>', '')) ELSE text END AS message,
           CASE WHEN job = 'mikrotik_syslog' AND regexp_matches(text, '^<[0-9]+>')
                THEN ['emergency','alert','critical','error','warning','notice','informational','debug'][(regexp_extract(text, '^<([0-9]+)>', 1)::HUGEINT % 8)::INT + 1]
                WHEN job = 'mikrotik_syslog' THEN 'unknown' END AS severity,
           CASE WHEN job = 'mikrotik_syslog' AND regexp_matches(text, '^<[0-9]+>')
                THEN ['critical','critical','critical','error','warning','info','info','debug'][(regexp_extract(text, '^<([0-9]+)>', 1)::HUGEINT % 8)::INT + 1]
                WHEN job = 'mikrotik_syslog' THEN 'unknown' END AS level,
           CASE WHEN job = 'mikrotik_syslog' AND regexp_matches(text, '^<[0-9]+>')
                THEN coalesce(regexp_split_to_array(trim(regexp_replace(text, '^<[0-9]+>', '')), '\s+')[4], 'unknown')
                WHEN job = 'mikrotik_syslog' THEN 'unknown' END AS host
    FROM logs
),
rules AS (
    SELECT * FROM (VALUES ('link_down', 5, 0), ('ppp_flap', 15, 5), ('collector_errors', 5, 0)) r(rule, w, threshold)
),
hits AS (
    SELECT r.rule, r.w, r.threshold, p.*
    FROM parsed p JOIN rules r ON
        (r.rule = 'link_down' AND p.job = 'mikrotik_syslog' AND contains(p.message, 'link down'))
        OR (r.rule = 'ppp_flap' AND p.job = 'mikrotik_syslog' AND contains(p.message, 'ppp') AND contains(p.message, 'terminating'))
        OR (r.rule = 'collector_errors' AND p.job = 'docker_containers' AND regexp_full_match(coalesce(p.container, ''), '.*collector.*') AND p.container IS NOT NULL AND contains(p.message, 'error'))
),
minutes AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:01:00+00', TIMESTAMPTZ '2024-03-06 00:00:00+00', INTERVAL 1 MINUTE)) AS t
),
counted AS (
    SELECT h.rule, m.t, h.job, h.host, h.container, h.severity, h.level, any_value(h.threshold) AS threshold, count(*) AS count
    FROM hits h JOIN minutes m ON h.ts > m.t - to_minutes(h.w) AND h.ts <= m.t
    GROUP BY h.rule, m.t, h.job, h.host, h.container, h.severity, h.level
)
SELECT rule, t, job, host, container, severity, level, count FROM counted WHERE count > threshold
