WITH
-- @events
o AS (
  SELECT _host, event_time, is_alert, rule_score,
    lag(event_time) OVER (PARTITION BY _host ORDER BY event_time) AS prev
  FROM evx
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 900000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY _host ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT _host, min(event_time) AS session_start, max(event_time) AS session_end,
  CAST(count(*) AS BIGINT) AS events, CAST(count_if(is_alert) AS BIGINT) AS alerts,
  CAST(max(rule_score) AS BIGINT) AS max_rule_score
FROM s GROUP BY _host, sid
