WITH
-- @events
SELECT _host, _user, time_window,
  CAST(count(*) AS BIGINT) AS total_events,
  CAST(count(*) FILTER (WHERE event_id = 1) AS BIGINT) AS proc_create_count,
  CAST(count(DISTINCT _process) AS BIGINT) AS unique_processes,
  CAST(count_if(_cmd <> 'UNKNOWN') AS BIGINT) AS cmd_events,
  count(*) / 5.0 AS events_per_minute,
  CASE WHEN count(*) FILTER (WHERE event_id = 1) > 0
       THEN CAST(count_if(f_unsigned) AS DOUBLE) / count(*) FILTER (WHERE event_id = 1) END AS unsigned_rate
FROM evx GROUP BY _host, _user, time_window
