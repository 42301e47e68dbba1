WITH calls AS (SELECT DISTINCT call_id, phone, period, campaign, contacted, call_ts FROM dial_attempts WHERE phone IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER series AS attempt_no,
           count(*) FILTER (WHERE contacted = 1) OVER (PARTITION BY phone, period, campaign ORDER BY call_ts, call_id
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_contacts
    FROM calls WINDOW series AS (PARTITION BY phone, period, campaign ORDER BY call_ts, call_id)),
counts AS (
    SELECT period, campaign, attempt_no, count(*) AS at_risk, count(*) FILTER (WHERE contacted = 1) AS reached
    FROM numbered WHERE earlier_contacts = 0 GROUP BY ALL)
SELECT period, campaign, attempt_no, at_risk, reached, reached / at_risk AS chance,
       1 - product(1 - reached / at_risk) OVER (PARTITION BY period, campaign ORDER BY attempt_no) AS reached_by
FROM counts
