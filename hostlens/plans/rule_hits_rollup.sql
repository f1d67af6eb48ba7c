WITH
-- @events
SELECT CASE grouping(_host, event_id) WHEN 0 THEN 'host_event' WHEN 1 THEN 'host' ELSE 'all' END AS level,
  _host, event_id, CAST(count(*) AS BIGINT) AS events, CAST(count_if(is_alert) AS BIGINT) AS alerts,
  CAST(coalesce(sum(rule_score), 0) AS BIGINT) AS rule_hits
FROM evx GROUP BY ROLLUP (_host, event_id)
