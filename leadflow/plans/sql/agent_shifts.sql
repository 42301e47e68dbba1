WITH calls AS (SELECT DISTINCT * FROM dialer_log WHERE agent_user IS NOT NULL),
marked AS (SELECT *, coalesce(call_ts - lag(call_ts) OVER w > INTERVAL 30 MINUTE, true)::int AS opens
           FROM calls WINDOW w AS (PARTITION BY agent_user ORDER BY call_ts, log_id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY agent_user ORDER BY call_ts, log_id) AS shift FROM marked)
SELECT agent_user, min(call_ts), max(call_ts), count(*), count(DISTINCT phone), coalesce(sum(duration_s), 0)::bigint
FROM numbered GROUP BY agent_user, shift
