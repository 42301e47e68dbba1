WITH calls AS (
    SELECT DISTINCT agent_user, call_ts AS s, call_ts + duration_s * INTERVAL 1 SECOND AS e
    FROM dialer_log WHERE agent_user IS NOT NULL AND duration_s > 0),
touched AS (
    SELECT *, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour FROM calls),
hours AS (SELECT agent_user, hour, greatest(s, hour) AS s, least(e, hour + INTERVAL 1 HOUR) AS e FROM touched),
instants AS (SELECT DISTINCT hour, s AS instant FROM hours),
counted AS (
    SELECT i.hour, i.instant, count(DISTINCT h.agent_user) AS agents
    FROM instants i JOIN hours h ON h.hour = i.hour AND h.s <= i.instant AND h.e > i.instant GROUP BY ALL),
fresh AS (
    SELECT hour, e, greatest(s, coalesce(max(e) OVER (PARTITION BY agent_user, hour ORDER BY s, e
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s)) AS s FROM hours),
busy AS (SELECT hour, sum(epoch_us(e) - epoch_us(s)) FILTER (WHERE e > s) / 1000000 AS busy_s FROM fresh GROUP BY hour)
SELECT hour, max(agents) AS peak_agents, min(instant) FILTER (WHERE agents = peak) AS peak_ts, busy_s
FROM (SELECT *, max(agents) OVER (PARTITION BY hour) AS peak FROM counted) JOIN busy USING (hour) GROUP BY hour, busy_s
