WITH
-- @events
a AS (SELECT row_number() OVER () AS aid, _host, event_time, _process FROM evx WHERE f_lsass_access),
c AS (
  SELECT a.aid, CAST(count(e._host) AS BIGINT) AS prior_events, CAST(count(DISTINCT e._process) AS BIGINT) AS prior_processes
  FROM a LEFT JOIN evx e ON e._host = a._host AND e.event_time >= a.event_time - INTERVAL 60 SECOND
    AND e.event_time < a.event_time
  GROUP BY a.aid
)
SELECT a._host, a.event_time, a._process, c.prior_events, c.prior_processes FROM a JOIN c USING (aid)
