WITH
-- @events
SELECT split_part(lower(regexp_replace(_host, '^\s+|\s+$', '', 'g')), '.', 1) AS canonical_host,
  time_window,
  CAST(count(*) AS BIGINT) AS total_events,
  CAST(count_if(is_alert) AS BIGINT) AS alerts,
  CAST(count(DISTINCT _host) AS BIGINT) AS name_variants,
  CAST(count(DISTINCT _process) AS BIGINT) AS unique_processes
FROM evx GROUP BY 1, 2
