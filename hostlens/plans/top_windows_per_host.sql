WITH
-- @events
ranked AS (
  SELECT _host, CAST(row_number() OVER (PARTITION BY _host ORDER BY rule_score DESC, time_window) AS BIGINT) AS rank,
    time_window, rule_score, top_reasons
  FROM evid
)
SELECT * FROM ranked WHERE rank <= 3
