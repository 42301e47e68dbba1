WITH leads AS (SELECT phone, min(period) AS cohort, strptime(min(period) || '01', '%Y%m%d') AS start
               FROM lead_assignments WHERE strlen(phone) = 10 GROUP BY phone),
bought AS (SELECT phone, cohort, date_diff('month', start, min(sale_ts)) AS months_after
           FROM leads JOIN home_sales ON sale_phone = phone AND sale_ts >= start GROUP BY phone, cohort, start),
sizes AS (SELECT cohort, start, count(*) AS leads FROM leads GROUP BY cohort, start),
months AS (SELECT cohort, leads, unnest(range(0, date_diff('month', start, (SELECT max(sale_ts) FROM home_sales)) + 1)) AS months_after
           FROM sizes),
counted AS (SELECT m.cohort, m.months_after, leads, count(phone) AS buyers
            FROM months m LEFT JOIN bought b ON b.cohort = m.cohort AND b.months_after = m.months_after GROUP BY ALL),
summed AS (SELECT *, (sum(buyers) OVER (PARTITION BY cohort ORDER BY months_after))::bigint AS buyers_to_date FROM counted)
SELECT *, ((20000 * buyers_to_date + leads) // (2 * leads)) / 100.0 AS conversion_pct FROM summed
