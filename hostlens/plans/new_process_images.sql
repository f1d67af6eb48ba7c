WITH
-- @events
d AS (SELECT _host, _process, event_time, CAST(event_time AS DATE) AS day FROM valid),
last AS (SELECT max(day) AS last_day FROM d)
SELECT _host, _process, min(event_time) FILTER (WHERE day = last_day) AS first_seen,
  CAST(count(*) FILTER (WHERE day = last_day) AS BIGINT) AS events
FROM d, last GROUP BY _host, _process, last_day HAVING min(day) = last_day
