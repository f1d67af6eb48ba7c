WITH
-- @events
g AS (
  SELECT _process, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT _host) AS BIGINT) AS hosts,
    CAST(count_if(is_alert) AS BIGINT) AS alerts
  FROM evx GROUP BY _process
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, _process) AS BIGINT) AS rank, _process, events, hosts, alerts
FROM g ORDER BY events DESC, _process LIMIT 10
