WITH
-- @events
g AS (
  SELECT _user, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT _host) AS BIGINT) AS hosts,
    CAST(count_if(is_alert) AS BIGINT) AS alerts
  FROM evx GROUP BY _user
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, _user) AS BIGINT) AS rank, _user, events, hosts, alerts
FROM g ORDER BY events DESC, _user LIMIT 10
