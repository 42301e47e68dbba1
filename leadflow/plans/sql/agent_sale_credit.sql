WITH tax AS (SELECT status, max(contact_type) AS kind FROM dispositions GROUP BY status),
calls AS (SELECT DISTINCT log_id, phone, call_ts, agent_user FROM dialer_log JOIN tax USING (status)
          WHERE kind = 'CONTACTOS EFECTIVOS' AND agent_user IS NOT NULL),
distinct_sales AS (SELECT DISTINCT * FROM home_sales WHERE sale_phone IS NOT NULL AND sale_ts IS NOT NULL),
sales AS (SELECT *, row_number() OVER () AS n FROM distinct_sales),
ranked AS (SELECT s.*, c.agent_user, c.log_id, c.call_ts,
                  row_number() OVER (PARTITION BY n ORDER BY c.call_ts DESC NULLS LAST, c.log_id DESC) AS r
           FROM sales s LEFT JOIN calls c ON c.phone = s.sale_phone AND c.call_ts::date <= s.sale_ts::date)
SELECT * EXCLUDE (n, r), date_diff('day', call_ts::date, sale_ts::date) AS days FROM ranked WHERE r = 1
