WITH
-- @events
starts AS (
  SELECT _host, _process, is_alert, f_lsass_access,
    make_timestamp(epoch_us(event_time) // 10000000 * 10000000 - k * 10000000) AS window_start
  FROM evx, range(0, 6) AS r(k)
)
SELECT _host, window_start,
  CAST(count(*) AS BIGINT) AS total_events,
  CAST(count_if(is_alert) AS BIGINT) AS alerts,
  CAST(count(DISTINCT _process) AS BIGINT) AS unique_processes,
  CAST(count_if(f_lsass_access) AS BIGINT) AS lsass_accesses
FROM starts GROUP BY _host, window_start
