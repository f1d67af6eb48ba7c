WITH
-- @events
j AS (SELECT w._host, w.time_window, w.total_events, e.rule_score FROM win w JOIN evid e USING (_host, time_window))
SELECT _host, time_window, lag(time_window) OVER w AS prev_window,
  CAST((epoch(time_window) - epoch(lag(time_window) OVER w)) / 60 AS BIGINT) AS gap_minutes,
  total_events - lag(total_events) OVER w AS events_change,
  rule_score - lag(rule_score) OVER w AS rule_score_change
FROM j WINDOW w AS (PARTITION BY _host ORDER BY time_window)
