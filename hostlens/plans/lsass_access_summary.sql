WITH
-- @events
SELECT _host, _process, CAST(count(*) AS BIGINT) AS accesses, min(event_time) AS first_seen,
  max(event_time) AS last_seen, CAST(count(DISTINCT time_window) AS BIGINT) AS windows
FROM evx WHERE f_lsass_access GROUP BY _host, _process
