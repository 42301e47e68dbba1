WITH calls AS (SELECT DISTINCT call_id, campaign, contacted, effective, call_ts::date AS day FROM dial_attempts),
spans AS (SELECT campaign, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS day FROM calls GROUP BY campaign),
daily AS (
    SELECT campaign, day, count(call_id) AS attempts, coalesce(sum(contacted), 0) AS contacts, coalesce(sum(effective), 0) AS effective
    FROM spans LEFT JOIN calls USING (campaign, day) GROUP BY ALL),
long AS (UNPIVOT daily ON attempts, contacts, effective INTO NAME measure VALUE value),
trends AS (SELECT *, median(value) OVER (PARTITION BY campaign, measure ORDER BY day ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) AS trend FROM long),
seasons AS (SELECT *, trend + median(value - trend) OVER (PARTITION BY campaign, measure, dayofweek(day)) AS expected FROM trends),
spreads AS (SELECT *, median(abs(value - expected)) OVER (PARTITION BY campaign, measure) AS spread FROM seasons),
scores AS (SELECT *, CASE WHEN spread <> 0 THEN (value - expected) / (1.4826 * spread) END AS score FROM spreads)
SELECT campaign, measure, day, value, expected, score, coalesce(abs(score) > 3.5, false) AS abnormal FROM scores
