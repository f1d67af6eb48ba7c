WITH
-- @events
SELECT _process, CAST(count(DISTINCT _host) AS BIGINT) AS hosts, CAST(count(*) AS BIGINT) AS events,
  list_sort(list_distinct(list(_host))) AS host_list
FROM valid WHERE _process <> 'UNKNOWN' GROUP BY _process HAVING count(DISTINCT _host) <= 2
