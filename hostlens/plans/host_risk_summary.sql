WITH
-- @events
h AS (
  SELECT _host, min(event_time) AS first_seen, max(event_time) AS last_seen, CAST(count(*) AS BIGINT) AS events,
    CAST(count_if(is_alert) AS BIGINT) AS alerts, CAST(count_if(f_hack_tool) AS BIGINT) AS hack_tool_events,
    CAST(count_if(f_lsass_access) AS BIGINT) AS lsass_accesses
  FROM evx GROUP BY _host
),
w AS (
  SELECT _host, CAST(count(*) AS BIGINT) AS windows, CAST(count_if(rule_score > 0) AS BIGINT) AS evidence_windows,
    max(rule_score) AS max_rule_score
  FROM evid GROUP BY _host
)
SELECT h._host, first_seen, last_seen, events, windows, evidence_windows, max_rule_score, alerts,
  hack_tool_events, lsass_accesses
FROM h JOIN w USING (_host)
