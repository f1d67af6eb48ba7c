WITH
-- @events
SELECT event_time, _host, event_id, _process, _parent, _cmd, f_powershell, f_encoded_cmd,
       f_long_cmd, f_office_spawn, f_hack_tool, f_attack_sig, f_unsigned, f_suspicious_dll,
       f_lsass_access, f_temp_write, rule_score, is_alert
FROM evx
