WITH
-- @events
g AS (
  SELECT _host, hour_of_day, CAST(count(*) AS BIGINT) AS events, CAST(count_if(is_alert) AS BIGINT) AS alerts
  FROM evx GROUP BY _host, hour_of_day
)
SELECT _host, hour_of_day, events, alerts, events / sum(events) OVER (PARTITION BY _host) AS share FROM g
