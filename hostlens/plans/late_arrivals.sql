WITH
-- @events
lags AS (SELECT _host, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag FROM valid)
SELECT _host, CAST(count(*) AS BIGINT) AS events, CAST(count_if(lag > 600) AS BIGINT) AS late_events,
  CAST(max(lag) AS DOUBLE) AS max_lag_seconds, count_if(lag > 600) / count(*) AS late_share
FROM lags GROUP BY _host
