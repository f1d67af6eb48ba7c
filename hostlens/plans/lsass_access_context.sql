WITH
-- @events
a AS (SELECT row_number() OVER () AS aid, _host, event_time, _process FROM evx WHERE f_lsass_access),
c AS (SELECT _host, _process, event_time, _cmd, _parent FROM evx WHERE event_id = 1),
m AS (
  SELECT a.aid, c.event_time AS creator_time, c._cmd AS creator_cmd, c._parent AS creator_parent,
    row_number() OVER (PARTITION BY a.aid ORDER BY c.event_time DESC, c._cmd, c._parent) AS rn
  FROM a JOIN c ON c._host = a._host AND c._process = a._process AND c.event_time <= a.event_time
)
SELECT a._host, a.event_time, a._process, m.creator_time, m.creator_cmd, m.creator_parent
FROM a LEFT JOIN m ON m.aid = a.aid AND m.rn = 1
