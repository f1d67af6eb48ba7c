WITH
-- @events
SELECT _host, time_window, [CAST(total_events AS DOUBLE), proc_create_count, network_conn_count,
  image_load_count, proc_access_count, file_create_count, dns_query_count, powershell_count,
  encoded_cmd_count, long_cmd_count, office_spawn_count, hack_tool_count, attack_sig_count,
  unsigned_count, suspicious_dll_count, lsass_access_count, temp_write_count, unique_processes,
  unique_parents, unique_users, avg_cmd_len, max_cmd_len, avg_proc_depth, system_ctx_count]::DOUBLE[]
  AS features
FROM win
