WITH
-- @events
r AS (SELECT raw_event_time, event_time IS NOT NULL AS ok, event_id, hostname, computer, received_at FROM norm)
SELECT reason, raw_event_time AS event_time, event_id, hostname, computer,
  timezone('UTC', received_at) AS received_at FROM (
  SELECT 'null_time' AS reason, * FROM r WHERE raw_event_time IS NULL UNION ALL
  SELECT 'bad_time', * FROM r WHERE raw_event_time IS NOT NULL AND NOT ok UNION ALL
  SELECT 'no_event_id', * FROM r WHERE event_id IS NULL UNION ALL
  SELECT 'no_host', * FROM r WHERE hostname IS NULL)
