WITH
-- @events
SELECT _host,
  CASE WHEN f_hack_tool OR f_attack_sig OR f_lsass_access THEN 'Critical'
       WHEN f_encoded_cmd OR f_office_spawn OR f_unsigned OR f_suspicious_dll THEN 'High'
       WHEN f_powershell OR f_long_cmd THEN 'Medium' ELSE 'None' END AS level,
  CAST(count(*) AS BIGINT) AS events
FROM evx WHERE is_alert GROUP BY 1, 2
