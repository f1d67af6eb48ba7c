-- Shared common table expressions: normalised, detected and featured events,
-- host windows and their rule evidence, over the raw events (@source).
norm AS (
  SELECT
    CASE WHEN regexp_full_match(event_time,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN timezone('UTC', try_cast(
           substr(event_time, 1, 10) || 'T' || substr(event_time, 12)
           || CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' ELSE 'Z' END
           AS TIMESTAMPTZ)) END AS event_time,
    CAST(event_id AS BIGINT) AS event_id,
    coalesce(image, 'UNKNOWN') AS _process,
    coalesce(parent_image, 'UNKNOWN') AS _parent,
    coalesce(command_line, 'UNKNOWN') AS _cmd,
    coalesce(hostname, 'UNKNOWN') AS _host,
    coalesce(user_name, 'UNKNOWN') AS _user,
    coalesce(image_loaded, '') AS _image_loaded,
    coalesce(target_image, '') AS _target_image,
    coalesce(target_filename, '') AS _target_filename,
    signed, signature_status, hashes,
    received_at, event_record_id, process_guid, parent_process_guid, destination_hostname,
    event_time AS raw_event_time, hostname, computer
  FROM @source
),
valid AS (SELECT * FROM norm WHERE event_time IS NOT NULL),
det AS (
  SELECT *,
    contains(lower(_process), 'powershell') AS f_powershell,
    contains(lower(_cmd), '-enc') AS f_encoded_cmd,
    length(_cmd) > 100 AS f_long_cmd,
    (contains(lower(_parent), 'winword') OR contains(lower(_parent), 'excel')
      OR contains(lower(_parent), 'outlook') OR contains(lower(_parent), 'onenote'))
    AND (contains(lower(_process), 'powershell') OR contains(lower(_process), 'cmd')
      OR contains(lower(_process), 'wscript') OR contains(lower(_process), 'cscript')) AS f_office_spawn,
    contains(lower(_process), 'mimikatz') OR contains(lower(_process), 'sharpview')
      OR contains(lower(_process), 'psexec') OR contains(lower(_process), 'cobalt')
      OR contains(lower(_process), 'meterpreter') OR contains(lower(_process), 'rubeus')
      OR contains(lower(_process), 'seatbelt') OR contains(lower(_process), 'sharphound')
      OR contains(lower(_process), 'bloodhound') AS f_hack_tool,
    contains(lower(_cmd), 'get-objectacl') OR contains(lower(_cmd), 'privilege::debug')
      OR contains(lower(_cmd), 'sekurlsa') OR contains(lower(_cmd), 'invoke-mimikatz')
      OR contains(lower(_cmd), 'lsadump') OR contains(lower(_cmd), 'net user /add')
      OR contains(lower(_cmd), 'whoami /all') OR contains(lower(_cmd), 'nltest') AS f_attack_sig,
    coalesce(event_id = 1, false) AND (signed IS NULL OR lower(signed) IN ('false', '0', 'nan')
      OR signature_status IS NULL OR NOT contains(lower(signature_status), 'valid')) AS f_unsigned,
    coalesce(event_id = 7, false) AND (contains(lower(_image_loaded), '\temp\')
      OR contains(lower(_image_loaded), '\appdata\')
      OR contains(lower(_image_loaded), '\programdata\')) AS f_suspicious_dll,
    coalesce(event_id = 10, false) AND contains(lower(_target_image), 'lsass') AS f_lsass_access,
    coalesce(event_id = 11, false) AND contains(lower(_target_filename), '\temp\') AS f_temp_write
  FROM valid
),
ev AS (
  SELECT *,
    CAST(f_powershell AS BIGINT) + CAST(f_encoded_cmd AS BIGINT) + CAST(f_long_cmd AS BIGINT)
      + CAST(f_office_spawn AS BIGINT) + CAST(f_hack_tool AS BIGINT) + CAST(f_attack_sig AS BIGINT)
      + CAST(f_unsigned AS BIGINT) + CAST(f_suspicious_dll AS BIGINT)
      + CAST(f_lsass_access AS BIGINT) + CAST(f_temp_write AS BIGINT) AS rule_score,
    CAST(length(_cmd) AS BIGINT) AS cmd_len,
    CAST(length(_process) - length(replace(_process, '\', '')) AS BIGINT) AS proc_depth,
    CAST(hour(event_time) AS BIGINT) AS hour_of_day,
    CAST(starts_with(_process, 'C:\Windows\System32') AS BIGINT) AS is_system_ctx,
    make_timestamp(epoch_us(event_time) // 300000000 * 300000000) AS time_window
  FROM det
),
evx AS (SELECT *, rule_score > 0 AS is_alert FROM ev),
win AS (
  SELECT _host, time_window,
    CAST(count(*) AS BIGINT) AS total_events,
    CAST(count(*) FILTER (WHERE event_id = 1) AS BIGINT) AS proc_create_count,
    CAST(count(*) FILTER (WHERE event_id = 3) AS BIGINT) AS network_conn_count,
    CAST(count(*) FILTER (WHERE event_id = 7) AS BIGINT) AS image_load_count,
    CAST(count(*) FILTER (WHERE event_id = 10) AS BIGINT) AS proc_access_count,
    CAST(count(*) FILTER (WHERE event_id = 11) AS BIGINT) AS file_create_count,
    CAST(count(*) FILTER (WHERE event_id = 22) AS BIGINT) AS dns_query_count,
    CAST(count_if(f_powershell) AS BIGINT) AS powershell_count,
    CAST(count_if(f_encoded_cmd) AS BIGINT) AS encoded_cmd_count,
    CAST(count_if(f_long_cmd) AS BIGINT) AS long_cmd_count,
    CAST(count_if(f_office_spawn) AS BIGINT) AS office_spawn_count,
    CAST(count_if(f_hack_tool) AS BIGINT) AS hack_tool_count,
    CAST(count_if(f_attack_sig) AS BIGINT) AS attack_sig_count,
    CAST(count_if(f_unsigned) AS BIGINT) AS unsigned_count,
    CAST(count_if(f_suspicious_dll) AS BIGINT) AS suspicious_dll_count,
    CAST(count_if(f_lsass_access) AS BIGINT) AS lsass_access_count,
    CAST(count_if(f_temp_write) AS BIGINT) AS temp_write_count,
    CAST(count(DISTINCT _process) AS BIGINT) AS unique_processes,
    CAST(count(DISTINCT _parent) AS BIGINT) AS unique_parents,
    CAST(count(DISTINCT _user) AS BIGINT) AS unique_users,
    CAST(avg(cmd_len) AS DOUBLE) AS avg_cmd_len,
    CAST(max(cmd_len) AS BIGINT) AS max_cmd_len,
    CAST(avg(proc_depth) AS DOUBLE) AS avg_proc_depth,
    CAST(sum(is_system_ctx) AS BIGINT) AS system_ctx_count
  FROM evx GROUP BY _host, time_window
),
evid AS (
  SELECT _host, time_window,
    CAST(encoded_cmd_count + office_spawn_count + hack_tool_count + attack_sig_count
      + unsigned_count + suspicious_dll_count + 2 * lsass_access_count + temp_write_count
      AS DOUBLE) + 0.5 * CAST(powershell_count AS DOUBLE) AS rule_score,
    coalesce(nullif(array_to_string(list_slice(list_filter([
      CASE WHEN encoded_cmd_count > 0 THEN 'Encoded PowerShell' END,
      CASE WHEN lsass_access_count > 0 THEN 'LSASS Access' END,
      CASE WHEN hack_tool_count > 0 THEN 'Hack Tool' END,
      CASE WHEN attack_sig_count > 0 THEN 'Attack Signature' END,
      CASE WHEN office_spawn_count > 0 THEN 'Office→Shell' END,
      CASE WHEN suspicious_dll_count > 0 THEN 'Suspicious DLL' END,
      CASE WHEN temp_write_count > 0 THEN 'Temp Write' END,
      CASE WHEN unsigned_count > 0 THEN 'Unsigned Binary' END,
      CASE WHEN powershell_count > 0 THEN 'PowerShell' END], lambda x: x IS NOT NULL), 1, 4), ', '), ''),
      '—') AS top_reasons
  FROM win
)
