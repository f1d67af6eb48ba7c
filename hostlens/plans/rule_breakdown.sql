WITH
-- @events
totals AS (
  SELECT count_if(f_powershell) a, count_if(f_encoded_cmd) b, count_if(f_long_cmd) c,
    count_if(f_office_spawn) d, count_if(f_hack_tool) e, count_if(f_attack_sig) f,
    count_if(f_unsigned) g, count_if(f_suspicious_dll) h, count_if(f_lsass_access) i,
    count_if(f_temp_write) j
  FROM evx
)
SELECT rule, CAST(hits AS BIGINT) AS hits FROM (
  SELECT 'PowerShell' AS rule, a AS hits FROM totals UNION ALL
  SELECT 'Encoded CMD', b FROM totals UNION ALL
  SELECT 'Long Command', c FROM totals UNION ALL
  SELECT 'Office→Shell', d FROM totals UNION ALL
  SELECT 'Hack Tool', e FROM totals UNION ALL
  SELECT 'Attack Signature', f FROM totals UNION ALL
  SELECT 'Unsigned Binary', g FROM totals UNION ALL
  SELECT 'Suspicious DLL', h FROM totals UNION ALL
  SELECT 'LSASS Access', i FROM totals UNION ALL
  SELECT 'Temp Write', j FROM totals)
