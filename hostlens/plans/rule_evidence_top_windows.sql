WITH
-- @events
SELECT CAST(row_number() OVER (ORDER BY e.rule_score DESC, e._host, e.time_window) AS BIGINT) AS rank,
  e._host, e.time_window, e.rule_score, e.top_reasons, w.total_events
FROM evid e JOIN win w USING (_host, time_window)
ORDER BY e.rule_score DESC, e._host, e.time_window
LIMIT 15
